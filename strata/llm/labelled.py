"""Sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_ids: int
) -> DataFrame:
    """Return the `text` and `label` of up to `max_ids` ids, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored, and an id with several labels takes the maximum. Only ids
    are shuffled; the sampled ids are broadcast for the join to their texts.
    """
    labelled = (
        labels.where(F.col(label).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    # Prefilter so that only about 2 * max_ids ids reach the task that selects the smallest hashes.
    hash_range = 2**64 * (2 * max_ids + 100) // max(labelled.count(), 1)
    id_hash = F.xxhash64("doc_id")
    cutoff = min(hash_range, 2**64 - 1) - 2**63
    sample = labelled.where(id_hash <= cutoff).orderBy(id_hash, "doc_id").limit(max_ids)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    return texts.join(F.broadcast(sample), "doc_id")


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def prior_log_odds(num_positive: float, num_negative: float) -> float:
    """Return the log odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((num_positive + 1) / (num_negative + 1)))
