"""Tests for URL rule matching against a brute-force scan of all rules for each URL."""

import random
import re
from collections import Counter

import pytest

from stallhouse.llm.url_rules import RULE_SCHEMA, filter_allowed_pages, evaluate_urls
from tests.building import make_df
from tests.comparing import assert_rows, assert_same_rows, get_physical_plan
from tests.llm.building import SCHEMAS, with_conflicting_columns


def brute_force_verdict(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def apply_url_rules(spark, urls, rules, **options):
    pages_df = make_df(spark, SCHEMAS["pages"], enumerate(urls))
    return evaluate_urls(pages_df, make_df(spark, RULE_SCHEMA, rules), **options)


def test_deeply_nested_rules_and_hot_url_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(
            rng.choices("ab/\x00\U0010ffff", k=rng.randint(0, 5))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(1500)
    ]
    urls = ["http://{}{}".format(*generate_host_and_path()) for _ in range(2000)] + [
        "http://a.b/ab"
    ] * 1000
    result_df = apply_url_rules(spark, urls, rules)
    assert_same_rows(
        result_df.collect(),
        [brute_force_verdict(*page, rules) for page in enumerate(urls)],
    )
    assert not re.search("Python|Arrow|Pandas|Join", get_physical_plan(result_df))


def test_hosts_match_by_whole_labels_and_longest_rule_takes_precedence(spark):
    rules = [
        ("org", "/a/long/path", "allow"),
        ("Example.org", "/", "block"),
        ("org", "/12345678", "allow"),
        ("both.net", None, "allow"),
        ("both.net", "", "block"),
        (None, "/", "block"),
    ]
    expected = {
        "https://WWW.Example.ORG/a?x=/a/long/path": ("example.org/", "block"),
        "https://example.org/a/long/path#top": ("org/a/long/path", "allow"),
        "https://example.org/12345678": ("example.org/", "block"),
        "https://example.org": (None, "allow"),
        "https://counterexample.org/": (None, "allow"),
        "https://example.org:80/": (None, "allow"),
        "ftp://both.net?to=http://example.org/": ("both.net", "block"),
    }
    verdicts = [(n, *verdict) for n, verdict in enumerate(expected.values())]
    assert_rows(
        apply_url_rules(spark, expected, rules), "page_id rule verdict", verdicts
    )


def test_evaluates_and_filters_edge_case_rows_preserving_input_columns(spark):
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://a.org/x\n",
        "http://" + "a." * 50_000 + "org/y",
    ]
    rows = [*enumerate(urls), (None, "http://a.org/y"), *[(9, "http://b.a.org/x")] * 2]
    rules = [("org", "/", "allow"), ("a.org", "/x", "block")]
    pages_df = with_conflicting_columns(make_df(spark, SCHEMAS["pages"], rows))
    rules_df = make_df(spark, RULE_SCHEMA, rules)
    assert_same_rows(
        evaluate_urls(pages_df, rules_df).collect(),
        [brute_force_verdict(*r, rules) for r in rows],
    )
    allowed_rows = [row for row in pages_df.collect() if row.page_id not in (4, 9)]
    assert_same_rows(filter_allowed_pages(pages_df, rules_df).collect(), allowed_rows)


def test_duplicate_pages_are_preserved_and_distributed_across_partitions(spark):
    rows = (
        [(None, "http://b.a.org/x")] * 900
        + [(None, None)] * 400
        + [(1, "http://a.org/")]
    )
    rules = [("org", "/", "allow"), ("a.org", "/x", "block")]
    result_df = evaluate_urls(
        make_df(spark, SCHEMAS["pages"], rows), make_df(spark, RULE_SCHEMA, rules)
    )
    rows_with_partition = result_df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows(
        [row[:-1] for row in rows_with_partition],
        [brute_force_verdict(*row, rules) for row in rows],
    )
    assert max(Counter(row[-1] for row in rows_with_partition).values()) < 400


def test_uses_default_without_rules_and_rejects_unknown_verdict(spark):
    assert_rows(
        apply_url_rules(spark, ["http://a.org/"], [], default="block"),
        "verdict",
        ["block"],
    )
    with pytest.raises(Exception, match="verdict must be"):
        apply_url_rules(spark, [], [("org", "/", "maybe")])
