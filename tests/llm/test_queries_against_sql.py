"""Test that corpus jobs expressible in SQL match their reference queries in DuckDB."""

import duckdb
import pytest

from strata.llm import queries, queries_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.url_verdicts,
        queries.exact_top_scores,
        queries.similar_documents,
    ],
)
def test_query_matches_duckdb(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
        expected = conn.sql(getattr(queries_sql, query.__name__.upper()))
        result_df = query(spark, str(data_dir))
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())
