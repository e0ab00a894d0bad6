"""Check operators that avoid single-task stages or pairwise joins against brute-force results."""

import random
import statistics
from datetime import timedelta
from itertools import pairwise

import pytest

from strata.functions.times import utc
from strata.operators.as_of import as_of_join
from strata.operators.components import connected_components
from strata.operators.gaps import find_gaps
from strata.operators.ranking import exact_summary_stats, rank_descending
from strata.operators.skew import hot_key_condition, lookup_join
from strata.queries import (
    gold,
    gold_sql,
    history,
    history_sql,
    reports,
    reports_sql,
    silver,
    silver_sql,
    validation,
    validation_sql,
)
from strata.session import create_small_df
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    records,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (history.history_from_bronze, history_sql),
        (history.history_as_of_join, history_sql),
        (history.history_integrity_audit, history_sql),
        (history.history_change_feed, history_sql),
        (history.status_transitions, history_sql),
        (reports.revenue_concentration, reports_sql),
        (reports.linked_accounts, reports_sql),
        (silver.silver_incremental_run, silver_sql),
        (silver.silver_all_feeds, silver_sql),
        (silver.silver_repair, silver_sql),
        (gold.gold_customers_upsert, gold_sql),
        (validation.quarantine_recovery, validation_sql),
    ],
)
def test_hot_key_handling_preserves_results(
    spark, snapshots, hot_keys, query, expected
):
    sql = getattr(expected, query.__name__.upper())
    assert_matches_sql(query(spark, snapshots["odd"]), snapshots["odd"], sql)


def test_hot_key_condition_matches_only_skewed_key(spark):
    df = spark.range(300_000).selectExpr("if(id < 100000, -1, id div 100) AS key")
    assert collect_sorted_tuples(
        df.where(hot_key_condition(df, ["key"])).distinct()
    ) == [(-1,)]
    assert hot_key_condition(df.where("key >= 0"), ["key"]) is None


def test_frequent_key_is_not_hot_when_small_relative_to_partition(spark):
    df = spark.range(5_000_000).selectExpr("if(id < 50000, -1, id) AS key")
    assert hot_key_condition(df, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, hot_keys, how):
    keys = [None, 1, 2] * 9 + [3, 4]
    df = create_small_df(spark, [{"key": key} for key in keys], "key int")
    lookup_df = create_small_df(
        spark, [{"key": k, "tag": 7} for k in (None, 1, 3, 5)], "key int, tag int"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_as_of_join_handles_nested_reversed_and_pre_epoch_intervals(
    spark, either_route
):
    rng = random.Random(5)
    years = (1, 1969, 1970, 2025, 9000)
    timestamps = [
        utc(year, 1, 2) + timedelta(microseconds=n)
        for year in years
        for n in range(-6, 6)
    ]
    versions = [
        dict(key=key, valid_from=start)
        | dict(valid_to=None if rng.random() < 0.1 else rng.choice(timestamps))
        for key, count in (("long", 40), ("short", 3))
        for start in rng.sample(timestamps, count)
    ]
    probes = [
        dict(key=key, time=time)
        for key in ("long", "short", "no", None)
        for time in timestamps
    ]

    def get_expected_valid_from(probe: dict):
        start_times = [
            version["valid_from"]
            for version in versions
            if version["key"] == probe["key"] and version["valid_from"] <= probe["time"]
            if version["valid_to"] is None or version["valid_to"] > probe["time"]
        ]
        return max(start_times, default=None)

    joined_df = as_of_join(
        create_small_df(spark, probes * 6, "key string, time timestamp"),
        create_small_df(
            spark, versions, "key string, valid_from timestamp, valid_to timestamp"
        ),
        ["key"],
        "time",
        [],
    )
    expected = [
        probe | {"valid_from": get_expected_valid_from(probe)} for probe in probes
    ] * 6
    assert_same_rows(joined_df.select("key", "time", "version.valid_from"), expected)


def test_rank_descending_handles_skew_and_wide_value_range(spark):
    rng = random.Random(2)
    values = [9.99] * 700 + [round(10 ** rng.uniform(-2, 12), 2) for _ in range(700)]
    values += [1000 + cents / 100 for cents in range(700)]
    rows = [{"id": row_id, "value": value} for row_id, value in enumerate(values)]
    df = create_small_df(spark, rows, "id int, value double")
    ranked_df = rank_descending(df, "value", "id", "rank")
    expected = [
        row | {"rank": 1 + sum(other > row["value"] for other in values)}
        for row in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_exact_median_handles_odd_and_even_counts_and_ties(spark, hot_keys):
    rng = random.Random(4)
    groups = {
        size: [rng.randrange(size + 3) for _ in range(size)]
        for size in (1, 2, 3, 200, 201)
    }
    groups |= {0: [5, 5, 9, 9], -1: [7] * 50}
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    df = create_small_df(spark, rows, "key int, value bigint")
    stats_df = exact_summary_stats(df, ["key"], "value")
    medians = {row["key"]: row["median"] for row in records(stats_df)}
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(6).sample(range(1000), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:]
    edges = [*zip(chain, chain[1:]), *((max(star), node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), *zip(cycle[1:], cycle)]
    edges_df = create_small_df(
        spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    expected = [
        dict(node=n, component=min(component))
        for component in (chain, star, cycle)
        for n in component
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_finds_gaps_across_bitmap_word_bucket_and_zero_boundaries(spark):
    rng = random.Random(8)
    boundary_values = [
        boundary + offset
        for boundary in (-64, 0, 1 << 20, 1 << 40)
        for offset in range(-70, 70)
    ]
    groups = {
        "dense": rng.sample(boundary_values, 500),
        "sparse": rng.sample(boundary_values, 9),
    }
    groups["one"] = [63]
    rows = [
        {"key": key, "n": n} for key, numbers in groups.items() for n in numbers * 2
    ]
    expected = [
        dict(key=key, first=lower + 1, last=upper - 1)
        for key, numbers in groups.items()
        for lower, upper in pairwise(sorted(numbers))
        if upper - lower > 1
    ]
    gaps_df = find_gaps(
        create_small_df(spark, rows, "key string, n bigint"), ["key"], "n"
    )
    assert_same_rows(gaps_df, expected)
