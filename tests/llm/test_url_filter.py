"""Test the Bloom cascade and URL filter against naive lookups. All URLs are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col

from cupel.llm.bloom_cascade import BloomCascade
from cupel.llm.url_filter import classify_urls
from tests.llm.support import assert_no_python_udfs, with_placeholder_columns
from tests.support import assert_same_rows, get_executed_plan, create_df

RULE_SCHEMA = "verdict string, host string, path string"


def run_url_filter(spark, urls, rules=(), domains=(), **options):
    pages_df = create_df(spark, "url string", zip(urls))
    lookup_dfs = create_df(spark, RULE_SCHEMA, rules), create_df(
        spark, "domain string", zip(domains)
    )
    return classify_urls(pages_df, *lookup_dfs, **options)


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe_df = spark.range(6000).select(col("id").cast("string").alias("key"))
    blocklist_df = spark.range(0, 9000, 7).select(col("id").cast("string").alias("key"))
    cascade = BloomCascade.of(blocklist_df, universe_df, bits_per_key=2)
    assert len(cascade.levels) > 3
    members_df = universe_df.filter(cascade.contains(col("key")))
    assert_same_rows(members_df, [(str(key),) for key in range(0, 6000, 7)])


@pytest.mark.parametrize("entries_per_cascade", [1000, 20])
def test_matches_brute_force(spark, entries_per_cascade):
    rng = random.Random(entries_per_cascade)
    labels = [
        itertools.product(["a", "b", "ab", "c"], repeat=depth) for depth in (1, 2, 3)
    ]
    hosts = [".".join(parts) for parts in itertools.chain(*labels)]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/X"]
    rules = [
        tuple(map(rng.choice, (["allow", "block"], hosts, paths))) for _ in range(35)
    ]
    domains = rng.sample(hosts[4:], 12)

    expected = []
    for host, path in itertools.product(hosts, paths):
        host_suffixes = [name for name in hosts if f".{host}".endswith(f".{name}")]
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if domain in host_suffixes and path.startswith(prefix)
        ]
        blocked_domain = max(set(host_suffixes) & set(domains), key=len, default=None)
        _, verdict, rule = max(
            matching_rules, default=(0, "block" if blocked_domain else "allow", None)
        )
        expected.append(
            (
                f"https://{host.upper()}{path}?q=/x",
                host,
                path,
                rule,
                verdict,
                blocked_domain,
            )
        )

    urls = [row[0] for row in expected]
    result = run_url_filter(
        spark, urls, rules, domains, entries_per_cascade=entries_per_cascade
    )
    assert_same_rows(result, expected)
    assert_no_python_udfs(result)
    assert "Join" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)


def test_handles_edge_case_urls_and_rules(spark):
    long_host = "x." * 50_000 + "test"
    rules = [
        ("block", "TEST", None),
        ("allow", "test", ""),
        (None, "é", "/"),
        ("block", None, "/"),
    ]
    expected = [
        *[
            (url, "", "", None, "allow", None)
            for url in (None, None, "", "test/a", "x://?test")
        ],
        ("x://É#/b", "É", "", None, "allow", None),
        ("a://é/b://test\n/", "é", "/b://test\n/", None, "block", "é"),
        (f"://{long_host}/", long_host, "/", "test", "block", None),
    ]
    result = run_url_filter(
        spark, [row[0] for row in expected], rules * 2, ["é", "é", "", None]
    )
    assert_same_rows(result, expected)


def test_handles_column_name_collisions_and_empty_tables(spark):
    pages_df = create_df(spark, "url string", [("x://a/b",)])
    pages_df = with_placeholder_columns(pages_df, "host", "fitting", "kind")
    result = classify_urls(
        pages_df,
        create_df(spark, RULE_SCHEMA, []),
        create_df(spark, "domain string", []),
    )
    assert_same_rows(
        result, [("x://a/b", "a", "fitting", "kind", "/b", None, "allow", None)]
    )
    assert run_url_filter(spark, [], [("block", "test", "/")]).collect() == []
