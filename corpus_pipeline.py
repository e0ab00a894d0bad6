"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard, packing, queries, substrings
from strata.llm.storage import publish_atomically, materialize, materialize_result
from strata.session import start_session
from strata.sources.folders import Location


def _select_with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `document` struct, to avoid column name collisions."""
    return docs.select(*columns, F.struct("*").alias("document"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as empty text."""
    score = queries.train_quality_scorer(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return docs.where(score >= queries.MIN_QUALITY_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document of each near-duplicate group, plus documents with no words."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, dropping documents that lose every word."""
    document = F.col("document")
    nested_df = _select_with_document_struct(docs, "doc_id", "text")
    nested_df = nested_df.withColumn("document", document.withField("text", F.lit("")))
    deduped_df = substrings.remove_duplicate_substrings(nested_df, window=50)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        document["n_chars"]
    )
    updated_document = document.withField("text", F.col("text")).withField(
        "n_chars", n_chars
    )
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(updated_document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the words, rebalancing by source, language and topic. Null is its own group."""
    mixture_df = queries.with_mixture(
        _select_with_document_struct(docs, "doc_id", "text", "source", "lang")
    )
    return mixture_df.where("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk texts and pack them into training sequences. Texts with no words get no sequence."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results in the shared directory."""

    def run_stages() -> DataFrame:
        (_, first_stage), *remaining_stages = STAGES
        docs = first_stage(
            spark, queries.read_table(spark, sf_dir, "documents"), sf_dir
        )
        for _, stage in remaining_stages:
            docs = stage(spark, materialize(docs), sf_dir)
        return docs

    return materialize_result(spark, run_stages)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output under `target` and skip completed stages.

    Rerun with the same arguments to resume an interrupted run. Use a new target for different input.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        checkpoint = Location(spark, target) / f"{number}_{name}"
        if not checkpoint.exists():
            publish_atomically(
                spark, checkpoint.path, partial(stage, spark, docs, sf_dir)
            )
        docs = spark.read.parquet(checkpoint.path)
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "target", help="gets a folder per stage; finished stages are skipped"
    )
    options = parser.parse_args()
    run_with_checkpoints(
        start_session("corpus-pipeline"), options.folder, options.target
    )


if __name__ == "__main__":
    main()
