"""Tests for Bloom filter cascade exactness and longest-match URL filtering."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from stayscope.llm import queries, recipe, url_filter
from stayscope.llm.bloom_cascade import BloomCascade
from stayscope.llm.queries_sql import URL_VERDICTS_SQL
from stayscope.llm.url_filter import (
    classify_urls,
    filter_allowed_urls,
    build_rule_table,
)
from stayscope.sources.tables import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, collect_column

# Synthetic URLs mapped to their expected (host, path, rule, verdict) under the default rules.
CASES = {
    "https://Example.ORG/es/x?q=/en/1": (
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://a.b.example.org/en/19#top": (
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://com/de/\nhttp://b.org/": ("com", "/de/\nhttp://b.org/", "com/de/", "block"),
    "http://É.example.com/fr/": ("É.example.com", "/fr/", "com/fr/", "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_multilevel_cascade_is_exact_over_key_universe(spark):
    universe = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    cascade = BloomCascade.of(universe.filter("id % 7 = 0"), universe, 200_000)
    assert len(cascade.levels) >= 4 and cascade.size_bytes < 2 * 200_000 / 7
    assert (
        universe.filter(cascade.contains(F.col("key")) != F.expr("id % 7 = 0")).count()
        == 0
    )
    with pytest.raises(ValueError, match="exceeds the size"):
        BloomCascade.of(universe, universe, 200_000, max_bytes=1000)


def test_classifies_edge_case_urls(spark):
    long_path = "/de/" + "x" * 100_000
    cases = CASES | {f"ftp://com{long_path}": ("com", long_path, "com/de/", "block")}
    pages = create_local_dataframe(
        spark, [(url, "old") for url in cases] * 2, "url string, rule string"
    )
    classified = classify_urls(
        with_conflicting_columns(pages), build_rule_table(spark, recipe.URL_RULES)
    )
    actual = Counter(
        classified.select("url", "host", "path", "rule", "verdict").collect()
    )
    assert actual == {(url, *expected): 2 for url, expected in cases.items()}


@pytest.mark.parametrize("rules_per_pass", [1000, 25])
def test_large_rule_set_matches_brute_force(spark, monkeypatch, rules_per_pass):
    monkeypatch.setattr(url_filter, "RULES_PER_PASS", rules_per_pass)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    host_paths = list(product(hosts, ["", "/", "/a", "/a/", "/a/b", "/b"]))
    rules = [
        (["allow", "block"][n % 2], *host_path)
        for n, host_path in enumerate(host_paths[::5])
    ]
    rules.append(("block", *rules[0][1:]))

    def reference_verdict(host: str, path: str) -> str:
        matches = [
            (len(suffix + prefix), len(suffix), verdict)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        return max(matches)[2] if matches else "block"

    url_verdicts = {
        f"http://{host}{path}": reference_verdict(host, path)
        for host, path in host_paths
    }
    pages = create_local_dataframe(spark, zip(url_verdicts), "url string")
    allowed = filter_allowed_urls(
        pages, build_rule_table(spark, rules), default="block"
    )
    assert set(collect_column(allowed, "url")) == {
        url for url, verdict in url_verdicts.items() if verdict == "allow"
    }


def test_query_matches_sql_without_joins_shuffles_or_udfs(spark, small_dir, capsys):
    verdicts = queries.url_verdicts(spark, small_dir)
    verdicts.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Join", "Exchange", "Python", "Arrow"))
    assert_matches_sql(verdicts, URL_VERDICTS_SQL, small_dir)


def test_accepts_empty_inputs_and_rejects_malformed_rules(spark):
    pages = create_local_dataframe(spark, [("http://example.org/",)], "url string")
    assert collect_column(
        classify_urls(pages, build_rule_table(spark, [])), "verdict"
    ) == ["allow"]
    assert (
        classify_urls(pages.limit(0), build_rule_table(spark, recipe.URL_RULES)).count()
        == 0
    )
    with pytest.raises(Exception, match="Malformed URL rule"):
        classify_urls(pages, build_rule_table(spark, [("block", None, "/")]))
