"""Tests that URL rules and blocklists produce exact verdicts regardless of Bloom filter saturation."""

import pytest
from pyspark.sql import functions as F

from eventgate.llm.queries import URL_RULES
from eventgate.llm.urls import canonical_url, judge_urls, apply_bloom_filter
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    get_physical_plan,
)

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_VERDICTS = {
    "https://a.example.com/en/1?x#y": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "HTTP://M.WWW.Example.COM/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "http://example.com?next=/en/": ("example.com", "", None, "allow"),
    "http://example.com:8080/en/": ("example.com:8080", "/en/", None, "allow"),
    "://É.net/fr/http://b.com/\n": ("É.net", "/fr/http://b.com/\n", "net/fr/", "block"),
    "ftp://net/es/"
    + "x" * 200_000: ("net", "/es/" + "x" * 200_000, "net/es/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "file:///en/": ("", "/en/", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def collect_verdicts(spark, urls, rules, **options):
    pages_df = documents(spark, [(None, url) for url in urls]).withColumn(
        "verdict", F.lit(0)
    )
    result_df = judge_urls(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), url="text", **options
    )
    return {
        row.text: (row.host, row.path, row.rule, row.verdict)
        for row in collect_and_check_passthrough(result_df, len(urls))
    }


def test_longest_matching_rule_takes_precedence(spark):
    assert (
        collect_verdicts(spark, [*EXPECTED_VERDICTS] * 2, URL_RULES)
        == EXPECTED_VERDICTS
    )


def test_handles_tied_duplicate_and_incomplete_rules(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("B.test", None, "allow"),
        ("b.test", "", "block"),
    ]
    rules += [(None, "/", "block"), ("c.test", "/", None), rules[0]]
    verdicts = collect_verdicts(
        spark, ["http://a.test/xy", "http://b.test", "http://c.test/"], rules
    )
    assert [verdicts[url][2:] for url in sorted(verdicts)] == [
        ("a.test/", "allow"),
        ("b.test", "block"),
        (None, "allow"),
    ]


def test_join_removes_bloom_filter_false_positives(spark):
    blocklist_df = spark.range(0, 6000, 2).select(
        F.format_string("https://www.s%d.test/p/?utm_source=x", "id").alias("url")
    )
    urls = [f"http://S{i}.test:80/p#top" for i in range(200)]
    verdicts = collect_verdicts(
        spark,
        urls,
        [("s0.test:80", "/", "allow")],
        blocked_urls=blocklist_df,
        max_blocks=1,
    )
    assert [url for url in urls if verdicts[url][3] == "block"] == urls[2::2]


def test_bloom_filter_has_full_recall_few_false_positives_and_no_python_udfs(spark):
    keys_df = spark.range(60_000).select("id", F.col("id").cast("string").alias("key"))
    candidates_df = apply_bloom_filter(
        keys_df, keys_df.filter("id < 10000").select("key"), 10_000
    )
    n_true_positives, n_false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 10_000), F.count_if(F.col("id") >= 10_000)
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 150
    assert "Python" not in get_physical_plan(candidates_df)


@pytest.mark.parametrize("max_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_unselected_html_column_is_pruned(spark, tmp_path, monkeypatch, max_bytes):
    monkeypatch.setattr("eventgate.llm.frames.MAX_BROADCAST_BYTES", max_bytes)
    pages_path = str(tmp_path / "pages")
    spark.createDataFrame(
        [(1, "http://a.net/fr/", "<p>")], "id int, url string, html string"
    ).write.parquet(pages_path)
    verdicts_df = judge_urls(
        spark.read.parquet(pages_path), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    ).select("id", "verdict")
    assert "ReadSchema: struct<id:int,url:string>" in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)
    assert verdicts_df.collect() == [(1, "block")]


def test_url_canonicalization(spark):
    url = F.lit("HTTPS://me@WWW.Shop.test.:443/A/b/?z=1&utm_medium=m&&a=2&gclid=9#part")
    assert (
        spark.range(1).select(canonical_url(url)).first()[0] == "shop.test/A/b?a=2&z=1"
    )


def test_handles_empty_pages_or_rules(spark):
    assert collect_verdicts(spark, [], URL_RULES) == {}
    assert collect_verdicts(spark, ["http://a.test/"], []) == {
        "http://a.test/": ("a.test", "/", None, "allow")
    }
