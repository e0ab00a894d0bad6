"""Test URL classification against brute-force rule matching. All hosts are fictitious."""

import random
import re
from collections import Counter

import pytest

from strata.llm import queries, urls
from tests.llm.corpus import make_dataframe, table

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string, host string"


def compute_expected_verdict(page_id, url, rules, default_verdict):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if (host == rule_host or host.endswith("." + rule_host))
        and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default_verdict, None))
    return page_id, host, path, rule, verdict


def test_sample_pages_match_brute_force(spark, sample):
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    expected = [
        compute_expected_verdict(row["page_id"], row["url"], rules, "allow")
        for row in table(sample, "pages")
    ]
    assert sorted(queries.url_verdicts(spark, sample).collect()) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, urls.BROADCAST_RULE_BYTES])
def test_handles_overlapping_prefixes_and_malformed_urls(
    spark, hot_keys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(urls, "BROADCAST_RULE_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def generate_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    rules = [
        (
            generate_string("ab.é", 4),
            "/" + generate_string("ab/", 3),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    rules.append(("b", "", "allow"))
    page_urls = [
        f"x://{generate_string('aAb.éÉ', 5)}{rng.choice('//?#')}{generate_string('abA/?#', 5)}"
        for _ in range(2000)
    ]
    page_urls += [
        None,
        "",
        "a/b",
        "://",
        "://a.b",
        "?x=y://b\n/a\n",
        "x://a/y://b/",
        "x://" + "a." * 9999 + "b/",
    ]
    pages = [(i % 1500 or None, url) for i, url in enumerate(page_urls)] * 2
    invalid_rules = [
        (None, "/", "allow"),
        ("a", "/", None),
        ("a/", "a", "allow"),
        ("", "/", "allow"),
    ]

    result_df = urls.classify_urls(
        make_dataframe(spark, pages, PAGES_SCHEMA),
        make_dataframe(spark, rules + invalid_rules, RULES_SCHEMA),
        "block",
        1,
    )
    expected = Counter(
        compute_expected_verdict(*page, rules, "block") for page in pages
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.org/en/15?x": ("example.org/en/1", "block"),
        "https://example.org/en/25": ("org/", "allow"),
        "https://myexample.org/es/": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "https://example.com:80/de/": (None, "allow"),
    }
    rules_df = make_dataframe(
        spark, [rule.values() for rule in queries.URL_RULES], RULES_SCHEMA
    )
    result_df = urls.classify_urls(
        make_dataframe(spark, enumerate(cases), PAGES_SCHEMA), rules_df
    )
    assert [row[3:] for row in sorted(result_df.collect())] == list(cases.values())


def test_default_verdict_applies_without_rules(spark):
    result_df = urls.classify_urls(
        make_dataframe(spark, [(1, "x://a/b")], PAGES_SCHEMA),
        make_dataframe(spark, [], RULES_SCHEMA),
    )
    assert result_df.collect() == [(1, "a", "/b", None, "allow")]
