"""Classify URLs against allow and block rules using hash-prefix blocklist lookups.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. These are
equi-joined to the rules on a SHA-256 prefix. Matches are verified against the full digest, and the
longest matching rule takes precedence. The cost per URL depends on the number of distinct host
label counts and path lengths in the rules, not on the number of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import materialize
from strata.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"
BROADCAST_RULE_BYTES = 32 << 20

_BYTES_OF_A_RULE = 100
_PARTS = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _CAPITALS, _CAPITALS.lower())


def _with_hashes(rows: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    hash_prefix = F.conv(F.substring("digest", 1, 2 * prefix_bytes), 16, 10).cast(
        "long"
    )
    return rows.withColumn("digest", F.sha2(expression, 256)).withColumn(
        "short", hash_prefix
    )


def _lookup_expressions(
    parsed: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Combine each URL's host suffixes (`label_counts`) with its path prefixes (`path_lengths`)."""

    def explode_up_to(values: list[int], max_value: Column) -> Column:
        return F.explode(
            F.filter(F.lit(values).cast("array<int>"), lambda n: n <= max_value)
        )

    dot_count = F.length("host") - F.length(F.replace("host", F.lit(".")))
    return (
        parsed.withColumn("labels", explode_up_to(label_counts, dot_count + 1))
        .withColumn("length", explode_up_to(path_lengths, F.length("path")))
        .selectExpr(
            "key", "substring_index(host, '.', -labels) || left(path, length) AS asked"
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Classify each page's `url` against `rules`, which has `host`, `path` and `verdict` columns.

    Returns each row's `page_id`, `host`, `path`, matched `rule` (host plus path) and `verdict`,
    which is `default` if no rule matches. The host is the text between the first `://` and the next
    `/`, `?` or `#`, with ASCII letters lowercased; the path follows it up to a `?` or `#`.
    Both are empty if the URL is null or has no `://`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's. The longest
    rule wins; ties go to block rules, then to the lexicographically last. A rule without a path
    matches every path. Rules with a missing host, an unknown verdict, a slash in the host or a path
    without a leading slash are ignored. Rows with null or duplicate IDs are classified normally,
    and extra columns are ignored. `prefix_bytes`, from 1 to 7, only affects performance.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default is allow or block, and a hash prefix has 1 to 7 bytes"
        )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        F.struct("page_id", F.xxhash64(url).alias("url")).alias("key"),
        _lowercase_host(F.regexp_extract(url, _PARTS, 1)).alias("host"),
        F.regexp_extract(url, _PARTS, 2).alias("path"),
    )
    rules = rules.select(
        _lowercase_host(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where(
        F.col("host").rlike("^[^/]+$")
        & F.substring("path", 1, 1).isin("", "/")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    label_counts, path_lengths, rule_bytes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.sum(F.octet_length("host") + F.octet_length("path") + _BYTES_OF_A_RULE),
    ).first()

    # "block" sorts after "allow", so the maximum struct is the rule with the highest precedence.
    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule).alias("size"), "verdict", rule.alias("rule"), "digest"
    )
    rule_index = _with_hashes(rules, rule, prefix_bytes).groupBy("short")
    rule_index = materialize(rule_index.agg(F.collect_set(entry).alias("entries")))
    lookups = _with_hashes(
        _lookup_expressions(parsed, label_counts, path_lengths),
        F.col("asked"),
        prefix_bytes,
    )
    if (rule_bytes or 0) <= BROADCAST_RULE_BYTES:
        candidates = lookups.join(F.broadcast(rule_index), "short")
    else:
        candidates = lookup_join(lookups, rule_index, ["short"], "inner")
    matches = F.filter(
        "entries", lambda candidate: candidate["digest"] == F.col("digest")
    )
    best_matches = candidates.groupBy("key").agg(
        F.max(F.array_max(matches)).alias("winner")
    )

    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = parsed.join(best_matches, "key", "left")
    return classified.select("key.page_id", "host", "path", "winner.rule", verdict)
