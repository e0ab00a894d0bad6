"""Save and load trained models and indexes so that later jobs can reuse them without retraining.

A model is saved as a folder. Its DataFrames are stored as Parquet, which Spark writes and reads in
parallel; the remaining fields are small and go in a single JSON file. Loading never executes code
from the folder.
"""

import json
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from strata.llm.boosted_trees import Ensemble
from strata.llm.language import LanguageModels
from strata.llm.neighbour_graph import NeighbourGraph
from strata.llm.storage import new_folder, materialize
from strata.llm.toxicity import ToxicityModel
from strata.sources.folders import Location

Model = Ensemble | ToxicityModel | LanguageModels | NeighbourGraph

_MODEL_TYPES = {
    "quality": Ensemble,
    "toxicity": ToxicityModel,
    "languages": LanguageModels,
    "neighbours": NeighbourGraph,
}
_METADATA_FILE = "model.json"


def _serialize(value: Any, location: Location) -> Any:
    """Convert a model or field to JSON-compatible values, writing DataFrames under `location`."""
    if is_dataclass(value):
        names = [field.name for field in fields(value)]
        return {
            name: _serialize(getattr(value, name), location / name) for name in names
        }
    if isinstance(value, DataFrame):
        return materialize(value, location.path).columns
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, range):
        return [value.start, value.stop, value.step]
    return value


def _deserialize(
    spark: SparkSession, target_type: type, serialized: Any, location: Location
) -> Any:
    if is_dataclass(target_type):
        field_args = [
            (field.type, serialized[field.name], location / field.name)
            for field in fields(target_type)
        ]
        return target_type(*(_deserialize(spark, *args) for args in field_args))
    if target_type is DataFrame:
        return spark.read.parquet(location.path).select(serialized)
    if target_type is np.ndarray:
        return np.array(serialized["values"], serialized["type"]).reshape(
            serialized["shape"]
        )
    if target_type is range:
        return range(*serialized)
    return serialized


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a classifier, language models or a neighbour graph to `path`, which must not exist."""
    model_type = next(
        (name for name, cls in _MODEL_TYPES.items() if isinstance(model, cls)), None
    )
    if model_type is None:
        raise TypeError(f"cannot save a {type(model).__name__}")
    with new_folder(spark, path) as folder:
        metadata = {"kind": model_type, "parts": _serialize(model, folder)}
        (folder / _METADATA_FILE).write_text(json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. Its results are identical to the original's."""
    folder = Location(spark, str(path))
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    return _deserialize(
        spark, _MODEL_TYPES[metadata["kind"]], metadata["parts"], folder
    )
