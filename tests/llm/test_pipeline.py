"""Test each pipeline stage on injected bad records, and the jobs on edge-case and empty tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    split_words,
    write_with_source_schema,
)

PER_DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.repeated_passages,
    queries.document_languages,
    queries.source_mixture,
    queries.similar_documents,
    queries.packed_sequences,
]
OTHER_QUERIES = [
    queries.nearest_neighbours,
    queries.exact_top_scores,
    queries.url_verdicts,
]


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    documents = table(sample, "documents")
    high_quality_ids = {
        row["doc_id"] for row in table(sample, "labels") if row["quality"]
    }
    base_text = next(
        r["text"]
        for r in documents
        if r["doc_id"] in high_quality_ids and r["n_chars"] > 3000
    )
    rng = random.Random(1)
    # Shuffling preserves the word statistics of high-quality text without duplicating any passage.
    words_a, words_b = (rng.sample(base_text.split(" "), 300) for _ in range(2))
    injected = {
        5000: words_a,
        5001: [word.upper() + "!!" for word in words_b[:30]] * 10,
        5002: words_a,
        5003: [*words_a[:150], "changed", *words_a[151:]],
        5004: [*words_b[:200], *words_a[20:80], *words_b[200:]],
    }
    texts = {doc_id: " ".join(words) for doc_id, words in injected.items()}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 6000))
    documents += [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    write_with_source_schema(sample, tmp_path, "documents", documents)

    conflicting_columns = [
        "document",
        "block",
        "topic",
        "n_words",
        "probability",
        "sampled",
        "score",
    ]
    docs_df = queries.read_table(spark, tmp_path, "documents")
    docs_df = docs_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    expected_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, sample).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == expected_dtypes

    assert outputs["quality"].keys() & injected.keys() == {5000, 5002, 5003, 5004}
    assert len(high_quality_ids - outputs["quality"].keys()) <= 0.01 * len(
        high_quality_ids
    )
    assert outputs["near_duplicates"].keys() & injected.keys() == {5000, 5004}
    assert outputs["repeated_passages"][5000].text == texts[5000]
    deduplicated_row = outputs["repeated_passages"][5004]
    assert (deduplicated_row.text, deduplicated_row.n_chars) == (
        " ".join(words_b),
        len(" ".join(words_b)),
    )
    counts_before, counts_after = (
        Counter(
            {
                doc_id: len(split_words(row.text))
                for doc_id, row in outputs[name].items()
            }
        )
        for name in ("repeated_passages", "mixing")
    )
    assert counts_after.total() / counts_before.total() == pytest.approx(0.5, abs=0.08)
    chunks_df = corpus_pipeline.pack_sequences(spark, docs_df, sample)
    assert dict(chunks_df.groupBy("doc_id").sum("n_tokens").collect()) == counts_after
    reconstructed = dict.fromkeys(outputs["mixing"], "")
    for chunk in chunks_df.orderBy("start").collect():
        reconstructed[chunk.doc_id] += chunk.text
    assert reconstructed == {
        doc_id: row.text or "" for doc_id, row in outputs["mixing"].items()
    }


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, *OTHER_QUERIES, corpus_pipeline.run]
)
def test_empty_tables_return_no_rows(spark, sample, tmp_path, query):
    for name in ("documents", "labels", "embeddings", "pages"):
        write_with_source_schema(sample, tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS * 2, [None, None]], ids=["odd", "null"]
)
def test_returns_one_row_per_edge_case_document(spark, sample, tmp_path, query, texts):
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": [None, "en"][i % 2],
            "quality": i % 2,
            "toxic": i % 2,
        }
        for i, text in enumerate(texts)
    ]
    write_with_source_schema(sample, tmp_path, "documents", rows)
    write_with_source_schema(sample, tmp_path, "labels", rows)
    actual = query(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in actual) == list(range(len(texts)))
