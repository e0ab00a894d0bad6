"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strata.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x0bvertical\x0cfeed\x1cseparator\x00nul ",
    "no\u00a0break\u2003space\u0085next İstanbul ÄÖÜ 😀",
    "12 34 !?",
    "x" * 100_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_dataframe(spark, rows, schema: str = "doc_id long, text string"):
    columns = [field.split()[0].strip("`") for field in schema.split(", ")]
    return create_small_df(spark, [dict(zip(columns, row)) for row in rows], schema)


def table(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_with_source_schema(
    source_dir, target_dir, name: str, rows: list[dict]
) -> None:
    """Write `rows` to `target_dir` using the schema of the same table in `source_dir`."""
    schema = pq.read_schema(Path(source_dir) / f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows, schema), Path(target_dir) / f"{name}.parquet"
    )
