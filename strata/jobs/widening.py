"""Schema evolution for Bronze tables: add a column for each new source field."""

import hashlib
import logging
import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from strata.functions.cells import infer_column_types
from strata.plans.messages import OFFSET_KEY
from strata.plans.sent_columns import ORDER_FIELDS, SourceColumn, SourceColumns
from strata.sources.tables import AppendTable

log = logging.getLogger(__name__)

# These names already have a different meaning in the quarantine table and other Bronze tables.
_RESERVED_COLUMNS = (
    "batch",
    "source_table",
    "table_name",
    "error_message",
    "produced_at",
    *OFFSET_KEY,
)
_MAX_READABLE_NAME_LENGTH = 60


def get_added_columns(table: AppendTable) -> SourceColumns:
    """Return the columns added by schema evolution, keyed by source field name."""
    return {
        field.metadata["sent_as"]: SourceColumn(
            field.name, field.dataType.simpleString()
        )
        for field in table.schema()
        if "sent_as" in field.metadata
    }


def find_new_column_names(table: AppendTable, source_names: Iterable[str]) -> list[str]:
    """Return the non-empty `source_names` that are not yet mapped to a column."""
    return sorted(set(source_names) - {"", *ORDER_FIELDS, *get_added_columns(table)})


def infer_type_mapping(cells_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each `column_name` from the `kind` of all its values."""
    return dict(
        infer_column_types(cells_df).select("column_name", "inferred_type").collect()
    )


def _resolve_column_name(source_name: str, used_names: Collection[str]) -> str:
    """Return `source_name` if valid and unused, otherwise a sanitized name with a hash suffix.

    The collision check is case-insensitive, like Spark's column resolution.
    """
    if (
        re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", source_name)
        and source_name.lower() not in used_names
    ):
        return source_name
    sanitized = re.sub(r"[^A-Za-z0-9]+", "_", source_name)[:_MAX_READABLE_NAME_LENGTH]
    return f"sent_{sanitized}_{hashlib.sha256(source_name.encode()).hexdigest()[:8]}"


def widen(table: AppendTable, column_types: Mapping[str, str]) -> SourceColumns:
    """Add a typed column for each new source field and return the full field-to-column mapping.

    Existing column types never change, so older files stay readable.
    """
    used_names = {*_RESERVED_COLUMNS, *map(str.lower, table.schema().names)}
    new_fields = []
    for source_name in find_new_column_names(table, column_types):
        field_json = {
            "name": _resolve_column_name(source_name, used_names),
            "type": column_types[source_name].replace("bigint", "long"),
            "nullable": True,
            "metadata": {"sent_as": source_name},
        }
        new_fields.append(StructField.fromJson(field_json))
        used_names.add(field_json["name"].lower())
    if new_fields:
        log.info("%s gains %d columns", table.folder.path, len(new_fields))
        table.widen(new_fields)
    return {**ORDER_FIELDS, **get_added_columns(table)}
