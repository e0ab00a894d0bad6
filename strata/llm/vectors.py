"""Validation, scoring and ranking helpers for vector search."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return the `vec_id` and double-precision `embedding` of each row that has both.

    Vectors with a null or non-finite component are dropped. Rows are deduplicated by ID, keeping
    the lexicographically greatest vector.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal vectors have the same hash.
    vector = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )


def inner_product(left: str, right: str) -> Column:
    """Return the inner product of two vectors, zero-padding the shorter one."""
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` highest-scoring candidates per query, breaking ties by smaller `vec_id`."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )
