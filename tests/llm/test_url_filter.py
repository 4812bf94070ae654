"""Tests for Bloom filter cascades and URL rules against brute force. All URLs are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import array, col

from rollcall.llm.bloom import BloomCascade, digest
from rollcall.llm.url_filter import build_host_blocklist, apply_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", list(enumerate(urls)))
    )


def test_bloom_cascade_is_exact_despite_per_level_false_positives(spark):
    universe_df = spark.range(4000, numPartitions=2).select(
        "id", digest(col("id")).alias("digest")
    )
    cascade = BloomCascade.build(
        universe_df.filter("id % 20 = 0").select("digest"), universe_df, n_hashes=3
    )
    matched_df = universe_df.filter(cascade.holds(array("digest"))[0]).select("id")

    assert len(cascade.levels) >= 4
    assert collect_sorted_rows(matched_df) == [(i,) for i in range(0, 4000, 20)]


def test_handles_edge_case_urls_and_rules_without_join(spark, capsys):
    rules = [
        ("NET", "/", "block"),
        ("ads.a.net", "/en/", "allow"),
        ("tie.org", None, "allow"),
        ("tie.org", "", "block"),
        (None, "/", "block"),
        ("a.c", "om/", "block"),
    ]
    expected = {
        None: ("", "", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://É.A.NET/P?u=http://b/#x": ("É.a.net", "/P", "net/", "block"),
        "http://a.planet/": ("a.planet", "/", None, "allow"),
        "://a.net:80/\n": ("a.net:80", "/\n", None, "allow"),
        "http://ads.a.net/en/": ("ads.a.net", "/en/", "ads.a.net/en/", "allow"),
        "http://x.top-ads.com#/": ("x.top-ads.com", "", None, "block"),
        "http://roads.a.com/": ("roads.a.com", "/", None, "allow"),
        "http://tie.org": ("tie.org", "", "tie.org", "block"),
        f"http://{'a.' * 50_000}net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    }
    pages_df = pages(spark, list(expected) * 2)
    verdicts_df = apply_url_rules(
        pages_df,
        create_df(spark, RULE_SCHEMA, rules),
        build_host_blocklist(pages_df, ["ads"]),
    )
    verdicts_df.explain()

    results = collect_sorted_rows(
        verdicts_df["page_id", "keys", "host", "path", "rule", "verdict"]
    )
    assert [row[1:] for row in results] == [
        ("extra", *row) for row in expected.values()
    ] * 2
    assert "Join" not in capsys.readouterr().out


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 400])
def test_applies_longest_matching_rule_regardless_of_pass_count(
    spark, max_filter_bytes
):
    rng = random.Random(0)
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product(["a", "ba"], repeat=n)
    ]
    paths = [
        "/" + "".join(chars) for n in range(4) for chars in product("x/", repeat=n)
    ]
    host_path_pairs = list(product(hosts, paths))
    rules = [
        (*pair, rng.choice(["allow", "block"]))
        for pair in rng.sample(host_path_pairs, 40)
    ]

    def match_longest_rule(host: str, path: str) -> tuple:
        matches = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages_df = pages(spark, [f"https://{host}{path}" for host, path in host_path_pairs])
    verdicts_df = apply_url_rules(
        pages_df,
        create_df(spark, RULE_SCHEMA, rules),
        max_filter_bytes=max_filter_bytes,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts_df["page_id", "rule", "verdict"])
    ] == [match_longest_rule(*pair) for pair in host_path_pairs]
