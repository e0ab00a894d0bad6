"""Helpers to union DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union like `union_all`, prepending a column with the name of each row's source DataFrame.

    Any existing column named `label_col` is replaced.
    """
    return union_all(
        df.drop(label_col).select(F.lit(name).alias(label_col), "*")
        for name, df in dfs.items()
    )
