"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, and each longer context tried first costs an escape. The model is not updated while a text
is encoded, and the predicted language is the one that needs the fewest bits.

The trees grow with the corpus and are never pruned, so they are stored as a table. Contexts that
end in the same two bytes form a branch. Each task holds some branches plus a replica of the shorter
contexts. A history, the n-gram made of a byte and its longest context, is encoded in the task that
holds its branch. Code lengths are broadcast for the most frequent histories and joined for the rest.

A byte sequence is packed into an integer, with its last byte least significant and a sentinel 1 bit
above its first byte. So `>> 8` drops the last byte to give its context, and the empty context is 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import blocks
from strata.llm.arrays import (
    find_sorted,
    from_lists,
    reduce_segments,
    find_runs,
    unique_counts,
    to_list_array,
)
from strata.llm.storage import materialize, materialize_result
from strata.llm.texts import Texts, map_texts
from strata.operators.skew import lookup_join

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_ORDER = 6
BLOCK_ENTRIES = 250_000
BROADCAST_LENGTHS = 2_000_000

_BRANCH_BYTES = 2
# Code lengths are rounded to multiples of this, so their sums do not depend on summation order.
_LEAST_BITS = 2.0**-24
_PARTLY_CODED = (
    "struct<bits: array<double>, rare: array<struct<history: long, n: long>>>"
)


def _last_bytes(sequences, num_bytes):
    """Return the last `num_bytes` bytes of each sequence as a packed sequence."""
    sentinel = 1 << 8 * num_bytes
    return sequences % sentinel + sentinel


def _extract_byte_ngrams(texts: Texts, order: int) -> pa.Array:
    """Pack each byte with the `order` bytes before it, left-padding with 0xFF (unused in UTF-8)."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.data])
    windows = np.ndarray(len(texts.data) + 1, ">i8", padded, strides=(1,))[1:]
    mask = (1 << 8 * (order + 1)) - 1
    histories = windows & mask
    for pos in range(order):
        histories[texts.bounds[:-1][texts.sizes > pos] + pos] |= mask & -1 << 8 * (
            pos + 1
        )
    return pa.array(histories)


class ContextTree:
    """Counts of how often each byte follows each context in one language.

    Escapes use PPM method C: a context's escape count is its number of distinct next bytes. After
    an escape, the bytes seen in the longer context are excluded from the shorter one.
    """

    def __init__(self, sequences: np.ndarray, counts: np.ndarray, order: int):
        """`sequences` must be sorted ascending and include every suffix of each sequence."""
        self.order = order
        self.sequences = sequences
        self.counts = counts
        starts, self.distinct = find_runs(sequences >> 8)
        self.contexts = sequences[starts] >> 8
        self.totals = np.add.reduceat(counts, starts)
        context_bytes = np.searchsorted(
            1 << 8 * np.arange(2, order + 2), sequences, "right"
        )
        suffix_idx = find_sorted(sequences, _last_bytes(sequences, context_bytes))
        self.totals_in_parent = np.add.reduceat(
            np.append(counts, 0)[suffix_idx], starts
        )

    def code_lengths(self, histories: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each history's last byte, given its context."""
        probs = np.ones(len(histories))
        excluded_count, excluded_bytes = np.zeros((2, len(histories)), np.int64)
        pending = np.ones(len(histories), bool)
        for length in range(self.order, -1, -1):
            rows = np.flatnonzero(pending)
            sequences = _last_bytes(histories[rows], length + 1)
            nodes = find_sorted(self.contexts, sequences >> 8)
            known = nodes >= 0
            rows = rows[known]
            nodes = nodes[known]
            entries = find_sorted(self.sequences, sequences[known])
            escapes = self.distinct[nodes]
            total = self.totals[nodes] - excluded_count[rows] + escapes
            probs[rows] *= np.where(entries >= 0, self.counts[entries], escapes) / total
            excluded_count[rows], excluded_bytes[rows] = (
                self.totals_in_parent[nodes],
                escapes,
            )
            pending[rows] = entries < 0
        probs[pending] /= 256 - excluded_bytes[pending]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModels:
    """Context trees stored as `entries`: the count `n` of each `sequence` per `language` index."""

    order: int
    languages: list[str]
    entries: DataFrame


def _count_ngrams(
    order: int, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["lang"].dictionary_encode()
        for code, lang in enumerate(encoded.dictionary.tolist()):
            lang_texts = Texts.of(
                batch["text"].filter(encoded.indices.to_numpy() == code)
            )
            for texts in lang_texts.chunks():
                histories, counts = (
                    _extract_byte_ngrams(texts, order).value_counts().flatten()
                )
                lang_ids = np.full(len(counts), languages.index(lang), np.int32)
                yield pa.record_batch(
                    {"language": lang_ids, "history": histories, "n": counts}
                )


def train_languages(documents: DataFrame, order: int = 4) -> LanguageModels:
    """Train one model per `lang` by counting contexts of up to `order` bytes in each full `text`.

    Rows with a null language or a null or empty text are skipped. Duplicate rows are counted each
    time, and other columns are ignored. Languages are indexed in alphabetical order.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"contexts have 0 to {MAX_ORDER} bytes")
    corpus = documents.selectExpr("string(lang) AS lang", "string(text) AS text").where(
        "lang IS NOT NULL AND text != ''"
    )
    languages = sorted(
        lang for (lang,) in corpus.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the lang column has more than {MAX_LANGUAGES} values")

    suffixes = F.array(
        *(_last_bytes(F.col("history"), length + 1) for length in range(order + 1))
    )
    entries = (
        corpus.mapInArrow(
            partial(_count_ngrams, order, languages),
            "language int, history long, n long",
        )
        .groupBy("language", "history")
        .agg(F.sum("n").alias("n"))
        .select("language", "n", F.explode(suffixes).alias("sequence"))
        .groupBy("language", "sequence")
        .agg(F.sum("n").alias("n"))
    )
    return LanguageModels(order, languages, materialize(entries))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _compute_branch_code_lengths(
    order: int, asked: pa.Table, entries: pa.Table
) -> pa.Table:
    histories = asked["history"].to_numpy()
    entries = entries.sort_by([("language", "ascending"), ("sequence", "ascending")])
    starts, _ = find_runs(entries["language"].to_numpy())
    trees = zip(
        *(np.split(entries[name].to_numpy(), starts[1:]) for name in ("sequence", "n"))
    )
    bits = np.column_stack(
        [ContextTree(*tree, order).code_lengths(histories) for tree in trees]
    )
    rounded = np.round(bits / _LEAST_BITS) * _LEAST_BITS
    return pa.table({"history": histories, "bits": _matrix_to_list_array(rounded)})


def compute_code_lengths(models: LanguageModels, histories: DataFrame) -> DataFrame:
    """Return each distinct `history` with its last byte's code length in `bits` per language."""
    distinct_histories = materialize(histories.select("history").distinct())
    num_blocks = (
        distinct_histories.count() + models.entries.count()
    ) // BLOCK_ENTRIES + 1

    def block_for_branch(col_name: str) -> Column:
        return blocks.block_for_key(
            F.shiftright(col_name, 8) % 256**_BRANCH_BYTES, num_blocks
        )

    is_replicated = F.col("sequence") < 256 ** (_BRANCH_BYTES + 1)
    all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
    block_ids = F.when(is_replicated, all_blocks).otherwise(
        F.array(block_for_branch("sequence"))
    )
    return blocks.cogroup_blocks(
        distinct_histories.withColumn("block", block_for_branch("history")),
        models.entries.withColumn("block", F.explode(block_ids)),
        partial(_compute_branch_code_lengths, models.order),
        "history long, bits array<double>",
    )


@dataclass(frozen=True)
class _FrequentCodeLengths:
    """Lookup from sorted `histories` to per-language `lengths`, with a trailing 0 for misses."""

    order: int
    histories: np.ndarray
    lengths: np.ndarray

    def code(self, texts: Texts) -> pa.Array:
        """Return each text's total `bits` for frequent histories and its counts of `rare` ones."""
        encoded = _extract_byte_ngrams(texts, self.order).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        indices = find_sorted(self.histories, distinct)
        bits = [
            reduce_segments(np.add, row[indices][codes], texts.sizes)
            for row in self.lengths
        ]

        misses = np.flatnonzero((indices < 0)[codes])
        text_idx = np.searchsorted(texts.bounds, misses, "right") - 1
        keys, counts = unique_counts(text_idx << 32 | codes[misses])
        rare = pa.StructArray.from_arrays(
            [distinct[keys % 2**32], counts], ["history", "n"]
        )
        rare = to_list_array(rare, np.bincount(keys >> 32, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [_matrix_to_list_array(np.transpose(bits)), rare], ["bits", "rare"]
        )


def _collect_frequent_code_lengths(
    models: LanguageModels, most: int
) -> _FrequentCodeLengths:
    """Collect code lengths for the highest frequency bands that fit within `most` histories."""
    sentinel = 256 ** (models.order + 1)
    banded = (
        models.entries.where(F.col("sequence") >= sentinel)
        .groupBy((F.col("sequence") - sentinel).alias("history"))
        .agg(F.floor(4 * F.log2(F.sum("n"))).alias("band"))
    )
    band_sizes = sorted(banded.groupBy("band").count().collect(), reverse=True)
    num_bands = np.searchsorted(
        np.cumsum([size for _, size in band_sizes]), most, "right"
    )
    frequent = banded.where(
        F.col("band").isin([band for band, _ in band_sizes[:num_bands]])
    )
    table = compute_code_lengths(models, frequent).toArrow().sort_by("history")
    lengths = np.zeros((len(models.languages), table.num_rows + 1))
    lengths[:, :-1] = from_lists(table["bits"])[0].reshape(-1, len(lengths)).T
    return _FrequentCodeLengths(models.order, table["history"].to_numpy(), lengths)


def code_lengths(
    documents: DataFrame,
    models: LanguageModels,
    broadcast_lengths: int = BROADCAST_LENGTHS,
) -> DataFrame:
    """Return each row's `doc_id` and the code length in `bits` of its full `text` per language.

    `bits` is null if the text is null or no languages were trained. At most `broadcast_lengths`
    code lengths are broadcast; this affects performance but not the result.
    """
    if not models.languages:
        return documents.select(
            "doc_id", F.lit(None).cast("array<double>").alias("bits")
        )
    languages = range(len(models.languages))

    def sum_code_lengths() -> DataFrame:
        frequent = _collect_frequent_code_lengths(
            models, broadcast_lengths // len(languages)
        )
        partials = F.when(
            F.col("text").isNotNull(), map_texts(frequent.code, _PARTLY_CODED)
        )
        encoded = documents.select("doc_id", partials.alias("partly")).select(
            "doc_id", "partly.*"
        )
        encoded = materialize(
            encoded.withColumn("row", F.monotonically_increasing_id())
        )

        rare = encoded.select("row", F.inline("rare"))
        rare_lengths = lookup_join(
            rare, materialize(compute_code_lengths(models, rare)), ["history"], "inner"
        )
        sums = F.array(
            *(F.sum(F.col("n") * F.col("bits")[lang_id]) for lang_id in languages)
        )
        joined = encoded.join(
            rare_lengths.groupBy("row").agg(sums.alias("rest")), "row", "left"
        )
        total = F.coalesce(F.zip_with("bits", "rest", lambda x, y: x + y), "bits")
        return joined.select("doc_id", total.alias("bits"))

    return materialize_result(documents.sparkSession, sum_code_lengths)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each `text`'s language, returning `doc_id`, `lang`, probability `score` and `bits`.

    Ties are broken alphabetically. A text that is null or has no letters gets `und` with score 0,
    as does every text if no languages were trained. Rows with null or duplicate ids are classified
    like any others, and other columns are ignored.
    """
    text = F.col("text").cast("string")
    cleaned = documents.select(
        "doc_id", F.when(text.rlike(r"\p{L}"), text).alias("text")
    )
    scored = code_lengths(cleaned, models).withColumn("least", F.array_min("bits"))
    lang_names = F.lit(models.languages).cast("array<string>")
    best_lang = F.try_element_at(lang_names, F.expr("int(array_position(bits, least))"))
    normalizer = F.expr(
        "aggregate(bits, 0D, (total, own) -> total + pow(2, least - own))"
    )
    return scored.select(
        "doc_id",
        F.coalesce(best_lang, F.lit(UNDETERMINED)).alias("lang"),
        F.coalesce(1 / normalizer, F.lit(0.0)).alias("score"),
        F.col("least").alias("bits"),
    )
