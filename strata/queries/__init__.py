"""Jobs and reports, each exposed as a function of `(spark, folder)` that returns a DataFrame.

`folder` holds a read-only warehouse snapshot with one `<table>.parquet` per table. Queries that
write create an isolated warehouse in the session's shared directory and read their results back
from it. Dates and thresholds are keyword arguments with defaults.

Modules ending in `_sql` provide independent DuckDB reference queries for the tests.
"""
