"""Training-data jobs, each taking a Spark session and a folder of input tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url), each as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    exact_search,
    graph_search,
    jaccard,
    mixing,
    packing,
    substrings,
    urls,
)
from strata.llm.labelled import in_fold
from strata.llm.language import identify_languages, train_languages
from strata.llm.neighbour_graph import build_graph
from strata.llm.quality import quality_score, train_quality
from strata.llm.texts import word_count
from strata.llm.topics import keyword_topic
from strata.llm.toxicity import toxicity_score, train_toxicity
from strata.session import configure, create_small_df

MIN_QUALITY_SCORE = 0.3
TOXICITY_THRESHOLD = 0.7
# Upweight rare sources and topics strongly, and rare languages more mildly.
MIXTURE = {
    "topic": mixing.TemperatureWeighting(0.5),
    "lang": mixing.TemperatureWeighting(0.7),
    "source": mixing.TemperatureWeighting(0.5),
}
URL_RULES = (
    {"host": "org", "path": "/", "verdict": urls.ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": urls.BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": urls.BLOCK},
    {"host": "com", "path": "/fr/", "verdict": urls.ALLOW},
    {"host": "com", "path": "/de/", "verdict": urls.BLOCK},
)
# Spark's default batch sizes assume small rows. Full documents would make batches tens of megabytes.
_LONG_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from `folder`, setting batch sizes for large rows unless already configured."""
    for key, value in _LONG_ROW_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark).read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def _classify(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_scorer(documents: DataFrame, labels: DataFrame) -> Column:
    """Train a quality model, holding out the first of five folds, and return its score column."""
    return quality_score(train_quality(documents, labels.where(~in_fold(0, 5))))


def with_mixture(documents: DataFrame) -> DataFrame:
    """Add each document's `topic`, `n_tokens`, `probability` and `sampled` flag."""
    topic_info = keyword_topic()
    enriched_df = documents.withColumns(
        {"topic": topic_info["topic"], "n_tokens": topic_info["n_words"]}
    )
    return mixing.calibrate(enriched_df, MIXTURE).withColumn(
        "sampled", mixing.is_sampled()
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build a plan for packing the documents into sequences of 512 to 8,192 words."""
    return packing.pack(read_table(spark, folder, "documents"), word_count())


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by graph search for each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return graph_search.search_to_recall(
        build_graph(vectors), vectors.where("vec_id % 20 = 0"), 20
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity(
        documents, read_table(spark, folder, "labels").where(~held_out)
    )
    return _classify(documents, held_out, toxicity_score(model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    score = train_quality_scorer(documents, read_table(spark, folder, "labels"))
    return _classify(documents, in_fold(0, 5), score, MIN_QUALITY_SCORE)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a hash of the rest."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated_df = substrings.remove_duplicate_substrings(documents, window=50)
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return urls.classify_urls(read_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        documents, train_languages(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "bits",
    )


def exact_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 matches for each id divisible by 50, quantizing to steps of 1/256."""
    sparse_rows = exact_search.to_sparse_rows(
        read_table(spark, folder, "embeddings"), scale=256
    )
    return exact_search.top_k(sparse_rows, sparse_rows.where("vec_id % 50 = 0"), 5)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Flag a rebalanced sample of half the corpus's words, with each document's sampling inputs."""
    mixture_df = with_mixture(read_table(spark, folder, "documents"))
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return jaccard.find_similar_groups(documents, shingle_words=3, threshold=0.9)
