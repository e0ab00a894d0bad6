"""Test helper for measuring the input row counts of a job's joins."""

from contextlib import contextmanager
from unittest.mock import patch


@contextmanager
def joined_rows(spark):
    """Record the row counts of both sides of each join on column names, which shuffles at scale."""
    df_class, row_counts = type(spark.range(0)), []
    original_join = df_class.join

    def counting_join(left, right, on=None, how=None):
        # Spark optimizes away a join with an empty side.
        if isinstance(on, str | list) and not right.isEmpty():
            row_counts.extend([left.count(), right.count()])
        return original_join(left, right, on, how)

    with patch.object(df_class, "join", counting_join):
        yield row_counts
