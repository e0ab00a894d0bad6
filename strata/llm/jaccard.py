"""Exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Two sets that meet the threshold must share a shingle in their short prefixes under any global
ordering of shingles (Rong et al., "Efficient and Scalable Processing of String Similarity Join",
2013). Candidates are generated with the rarest-first ordering, filtered by each of the other
orderings, and only then verified against the full sets.

`find_similar_pairs` returns every link, and `count_links` counts links per document.
`find_similar_groups` needs only the connected components, so it skips pairs that are already
connected. This avoids quadratic cost for groups of duplicates:

1. Identical sets are deduplicated into one node.
2. The nodes in each prefix shingle's posting list are compared with two leaders of that list.
3. The remaining pairs in a list, those from different components, are compared in bounded tiles.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import BLOCK_BYTES
from strata.llm.shingles import build_ordered_sets
from strata.llm.storage import materialize, materialize_result
from strata.operators.components import connected_components
from strata.operators.skew import lookup_join

TILE_ROWS = 1000


class SimilarPairs(NamedTuple):
    """Similarity `links` between distinct sets, and `members` mapping documents to those sets."""

    links: DataFrame
    members: DataFrame


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that could have a match, using each one's minimum id as its `node`."""
    aggregates = [
        F.any_value(name, True).alias(name) for name in ("size", "shared", "prefixes")
    ]
    by_digest = sets.where("digest IS NOT NULL").groupBy("digest")
    return materialize(by_digest.agg(F.min("doc_id").alias("node"), *aggregates))


def _assign_labels(sets: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Set column `name` to the `label` of each document's digest, or its id if it has no digest."""
    members = sets.where("digest IS NOT NULL").select("doc_id", "size", "digest")
    labelled = lookup_join(members, labels, ["digest"], "inner").select(
        "doc_id", "size", "label"
    )
    singletons = sets.where("digest IS NULL").select("doc_id", "size", "doc_id")
    return labelled.union(singletons).toDF("doc_id", "n_shingles", name)


def _build_postings(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one posting per shingle in each node's first prefix.

    `room` is the positional filter bound: the size of the largest set that the node can still match
    if this is their first common shingle.
    """
    numer, denom = threshold.as_integer_ratio()
    prefix = f"slice(shared, 1, size(shared) - ({numer} * size + {denom - 1}) div {denom} + 1)"
    max_match_size = f"{numer + denom} * cast(n_shared - at AS long) div {numer} - size"
    return nodes.selectExpr(
        "node",
        "size",
        "size(shared) AS n_shared",
        f"posexplode({prefix}) AS (at, shingle)",
    ).selectExpr("shingle", f"struct(node, size, {max_match_size} AS room) AS one")


def _is_candidate_pair() -> Column:
    return F.expr(
        "one.node != other.node AND one.size <= other.room AND other.size <= one.room"
    )


def _join_list_summary(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join postings to their list's summary, materialized so that Spark can split skewed lists."""
    return lookup_join(postings, materialize(summaries), ["shingle"], "inner")


def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each posting with its list's leaders: the most typical node and a random node."""
    typical = F.min_by("one", F.struct(F.expr("one.size / one.room"), "one.node"))
    sampled = F.min_by("one", F.xxhash64("one.node"))
    summaries = (
        postings.groupBy("shingle")
        .agg(
            F.array_distinct(F.array(typical, sampled)).alias("leaders"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    joined = _join_list_summary(postings, summaries)
    return joined.select("one", F.explode("leaders").alias("other")).where(
        _is_candidate_pair()
    )


def _filter_pairable_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep postings with a size-compatible candidate in their list, without generating pairs."""
    by_size = candidates.groupBy(
        F.col("shingle").alias("list"), F.col("one.size").alias("size")
    )
    join_condition = F.expr("shingle = list AND one.size <= room AND size <= one.room")
    size_bounds = materialize(by_size.agg(F.max("one.room").alias("room")))
    return postings.join(size_bounds, join_condition, "left_semi")


def _pairs_in_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Generate each list's candidate pairs in bounded tiles, where left `part` < right `part`."""
    is_left = F.col("is_one")
    tagged = left.withColumn("is_one", F.lit(True)).union(
        right.withColumn("is_one", F.lit(False))
    )
    tagged = materialize(tagged)
    tile_counts = tagged.groupBy("shingle").agg(
        F.ceil(F.count_if(is_left) / TILE_ROWS).alias("across"),
        F.ceil(F.count_if(~is_left) / TILE_ROWS).alias("down"),
    )
    tiled = _join_list_summary(tagged, tile_counts.where("across > 0 AND down > 0"))

    def hash_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("one.node"), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    left_tiles = tiled.where(is_left).select(
        "shingle",
        "one",
        "part",
        hash_salt("across").alias("x"),
        explode_salts("down").alias("y"),
    )
    right_tiles = tiled.where(~is_left).select(
        "shingle",
        F.col("one").alias("other"),
        F.col("part").alias("other_part"),
        explode_salts("across").alias("x"),
        hash_salt("down").alias("y"),
    )
    return (
        left_tiles.join(right_tiles, ["shingle", "x", "y"])
        .where(_is_candidate_pair())
        .where("part < other_part")
    )


def _pairs_between_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Pair postings that share a posting list but belong to different components.

    A list's largest component sorts last by `part`, so it is never paired with itself. Lists of two
    are skipped: one of the two postings was a leader, so the pair has already been checked.
    """
    labelled = (
        postings.withColumn("node", F.col("one.node"))
        .join(components, "node", "left")
        .select("shingle", "one", F.coalesce("component", "node").alias("component"))
    )
    summaries = (
        labelled.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
        .where("n > 2 AND n > largest.n")
    )
    part = "struct(component = largest.component AS is_largest, component) AS part"
    pending = materialize(
        _join_list_summary(labelled, summaries).selectExpr("shingle", "one", part)
    )
    non_largest = _filter_pairable_postings(
        pending.where("NOT part.is_largest"), pending
    )
    return _pairs_in_tiles(non_largest, _filter_pairable_postings(pending, non_largest))


def _join_node_fields(pairs: DataFrame, nodes: DataFrame, *fields: str) -> DataFrame:
    """Join each pair to the given `fields` of its two nodes, as the structs `a` and `b`."""
    pairs = pairs.select("low", "high")
    for join_key, name in (("low", "a"), ("high", "b")):
        node_fields = nodes.select(
            F.col("node").alias(join_key), F.struct(*fields).alias(name)
        )
        pairs = pairs.join(node_fields, join_key)
    return pairs


def _links(candidates: DataFrame, nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidates that pass every ordering's prefix filter and meet the threshold."""
    numer, denom = threshold.as_integer_ratio()
    pairs = candidates.selectExpr(
        "least(one.node, other.node) AS low", "greatest(one.node, other.node) AS high"
    ).distinct()
    overlap = "forall(zip_with(a.prefixes, b.prefixes, (x, y) -> arrays_overlap(x, y)), hit -> hit)"
    filtered = _join_node_fields(pairs, nodes, "prefixes").where(overlap)
    intersection_size = F.size(F.array_intersect("a.shared", "b.shared")).cast("long")
    sizes = {
        "n_shared": intersection_size,
        "n_united": F.expr("a.size + b.size") - intersection_size,
    }
    compared = _join_node_fields(filtered, nodes, "size", "shared").withColumns(sizes)
    return compared.where(f"{denom} * n_shared >= {numer} * n_united").select(
        "low", "high", *sizes
    )


def _components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    nodes = _build_nodes(sets)
    postings = _build_postings(nodes, threshold)

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return materialize(_links(candidates, nodes, threshold).select("low", "high"))

    components = connected_components(verify_pairs(_pairs_with_leaders(postings)))
    cross_component_links = verify_pairs(
        _pairs_between_components(postings, components)
    )
    if not cross_component_links.isEmpty():
        components = connected_components(components.union(cross_component_links))
    node_components = nodes.select("digest", "node").join(components, "node", "left")
    labels = node_components.select(
        "digest", F.coalesce("component", "node").alias("label")
    )
    return _assign_labels(sets, labels, "component_id")


def find_similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_orderings: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents whose `text`s are linked by a Jaccard similarity of at least `threshold`.

    Returns each row's `doc_id`, its set size `n_shingles`, and `component_id`, the minimum id in
    its connected component. ASCII letters are lowercased, and shingles are compared by 64-bit hash.
    `num_orderings` is the number of global orderings; it affects performance but not the result.

    A text with fewer than `shingle_words` words is a single shingle. Null or empty texts match
    nothing, and neither do rows with a null id, whose component is null. Each id should identify
    one text; duplicate rows each get a result. Other columns are ignored. A task holds about
    `block_bytes` of text, or a single longer document.
    """
    ratio = _to_fraction(threshold)
    sets = build_ordered_sets(
        documents, shingle_words, ratio, num_orderings, block_bytes
    )
    return materialize_result(
        documents.sparkSession, lambda: _components(materialize(sets), ratio)
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_orderings: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Find all links between distinct shingle sets. Input is handled as in `find_similar_groups`.

    `members` maps each document to its `representative_id`, the minimum id with an identical set.
    `links` has the representatives `low` and `high`, their intersection size `n_shared` and their
    union size `n_united`. The number of links is quadratic in the number of near-duplicates.
    """
    ratio = _to_fraction(threshold)
    sets = materialize(
        build_ordered_sets(documents, shingle_words, ratio, num_orderings, block_bytes)
    )
    nodes = _build_nodes(sets)
    postings = _build_postings(nodes, ratio).withColumn("part", F.col("one.node"))
    links = _links(_pairs_in_tiles(postings, postings), nodes, ratio)
    labels = nodes.select("digest", F.col("node").alias("label"))
    return SimilarPairs(links, _assign_labels(sets, labels, "representative_id"))


def count_links(pairs: SimilarPairs) -> DataFrame:
    """Return each member's `doc_id`, `n_shingles`, `component_id` and `n_links` to other documents.

    Exact duplicates link to each other and to all duplicates of their neighbours; these links are
    counted without generating the pairs. Rows that share an id count as one document, and rows with
    a null id have no links.
    """
    links = materialize(pairs.links.select("low", "high"))
    members = materialize(pairs.members)
    members = members.withColumnRenamed("representative_id", "node")
    doc_counts = members.groupBy("node").agg(F.count_distinct("doc_id").alias("copies"))
    edges = links.union(links.select("high", "low")).toDF("node", "partner")
    neighbour_counts = lookup_join(edges, doc_counts, ["node"], "inner").select(
        "partner", "copies"
    )
    link_counts = (
        doc_counts.union(neighbour_counts)
        .groupBy("node")
        .agg((F.sum("copies") - 1).alias("n_links"))
        .join(connected_components(links), "node", "left")
    )
    return lookup_join(members, materialize(link_counts), ["node"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _join_on_doc_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)


def _deduplicate_by_id_and_text(documents: DataFrame) -> DataFrame:
    """Keep one row per id and text: the one that sorts first when cast to a string."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("row"))
    min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    return packed.groupBy("doc_id", "text").agg(min_row).select("row.*")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each group from `find_similar_groups`, with all its columns.

    Rows with the same id and text are deduplicated deterministically. Rows with a null id are all
    kept.
    """
    groups = find_similar_groups(documents, shingle_words, threshold)
    canonical_docs = _join_on_doc_id(
        documents, groups.where("doc_id != component_id"), "left_anti"
    )
    id_counts = groups.where("doc_id = component_id").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.where("count > 1"))
    if duplicate_ids.isEmpty():
        return canonical_docs
    deduplicated = _deduplicate_by_id_and_text(
        _join_on_doc_id(canonical_docs, duplicate_ids, "left_semi")
    )
    return _join_on_doc_id(canonical_docs, duplicate_ids, "left_anti").union(
        deduplicated
    )
