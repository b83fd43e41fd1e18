"""Tests for Bloom filter cascades and the URL filter backed by them."""

import pytest
from pyspark.sql import functions as F

from riskloom.llm.bloom_cascade import BloomCascade
from riskloom.llm.jobs import URL_RULES
from riskloom.llm.url_filter import find_hosts_with_keywords, apply_url_rules
from riskloom.operators.columns import create_local_df
from tests.helpers import get_executed_plan, collect_rows

RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    keys_df = spark.range(60_000, numPartitions=3).select(
        F.concat(F.lit("host"), "id").alias("key"), "id"
    )
    is_member = F.col("id") % 12 == 0
    cascade = BloomCascade.build(
        keys_df.filter(is_member).select("key"), keys_df.select("key")
    )
    assert len(cascade.levels) >= 3
    assert cascade.size_in_bytes() < 2 * 5000
    assert keys_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    with pytest.raises(ValueError, match="needs over 100 bytes"):
        BloomCascade.build(
            keys_df.filter(is_member).select("key"),
            keys_df.select("key"),
            max_bytes=100,
        )


def test_url_rules_produce_expected_verdicts(spark):
    # Synthetic URLs.
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://x.org/", "example.net", "", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://É.example.com/de", "É.example.com", "/de", None, "allow"),
        (
            "http://example.com/de/\n" + "x" * 50_000,
            "example.com",
            "/de/\n" + "x" * 50_000,
            "example.com/de/",
            "block",
        ),
        (
            "http://casino-win.example.org/fr/",
            "casino-win.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        (
            "http://casino-win.example.org/en/",
            "casino-win.example.org",
            "/en/",
            None,
            "block",
        ),
        ("http://roads.example.org/", "roads.example.org", "/", None, "allow"),
        ("http://www.listed.test", "www.listed.test", "", None, "block"),
        ("http://a.test/b/", "a.test", "/b/", "a.test/", "block"),
    ]
    conflicting_rules = [
        ("a.test", "/", "allow"),
        ("A.test", "/", "block"),
        ("test", "/b/", "allow"),
        (None, None, "block"),
    ]
    pages_df = create_local_df(
        spark, [(case[0], 0, 0) for case in cases], "url string, host int, rule int"
    ).coalesce(2)
    blocklist_df = find_hosts_with_keywords(pages_df).union(
        create_local_df(spark, [("listed.test",), ("",), (None,)], "host string")
    )
    result_df = apply_url_rules(
        pages_df,
        create_local_df(spark, [*URL_RULES, *conflicting_rules], RULES_SCHEMA),
        blocklist_df,
    )
    assert (
        collect_rows(result_df.select("url", "host", "path", "rule", "verdict"))
        == cases
    )
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Python", "Arrow", "Exchange", "Join")
    )


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = create_local_df(spark, [("http://a.net/",)], "url string")
    empty_df = create_local_df(spark, [], RULES_SCHEMA)
    assert apply_url_rules(pages_df, empty_df, empty_df).first().verdict == "allow"
    assert apply_url_rules(
        pages_df.limit(0), create_local_df(spark, URL_RULES, RULES_SCHEMA), empty_df
    ).isEmpty()
