"""URL filtering by host and path, with allow/block rule lists of any size.

A rule matches a URL if the URL's host is the rule's host or a subdomain of it, and the URL's path
starts with the rule's path. Both are prefix matches once hosts are in reverse domain notation, as
in ``org.example.``. One sorted sweep therefore finds the matching rule hosts for each URL, and a
second finds the longest matching rule path for each of those hosts.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallhouse.llm.copies import explode_copies
from stallhouse.llm.frames import with_packed_row
from stallhouse.llm.prefix_sweep import with_prefix_stack
from stallhouse.session import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _string_or_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def _parse_host_and_path() -> dict[str, Column]:
    url = _string_or_empty("url")
    return {
        "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }


def _host_key(host: Column) -> Column:
    """Reverse the host's labels and append a dot, so prefixes match only at label boundaries."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    return F.concat(host_key, F.lit("#"), path)


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules by host and path. A greater ``entry`` takes precedence."""
    is_valid_verdict = F.col("verdict").isin(ALLOW, BLOCK)
    verdict = F.when(is_valid_verdict, F.col("verdict")).otherwise(
        F.raise_error(F.lit(f"a rule's verdict must be '{ALLOW}' or '{BLOCK}'"))
    )
    deduplicated = (
        rules.filter(~F.col("host").rlike("[/?#]"))
        .groupBy(
            _ascii_lower(F.col("host")).alias("host"),
            _string_or_empty("path").alias("path"),
        )
        .agg(F.max(verdict).alias("verdict"))
    )
    rule = F.concat("host", "path")
    entry = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        _host_key(F.col("host")).alias("host_key"), "path", entry.alias("entry")
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and ``verdict`` for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. The longest matching rule takes
    precedence, with ties broken by the longer host. A rule listed with both verdicts blocks. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A rule with a null host matches
    nothing, and one without a path matches every path.

    A URL's host runs from its first ``://`` to ``/``, ``?``, ``#`` or the end, and is
    ASCII-lowercased. Its path runs from there to ``?``, ``#`` or the end. Nothing else is
    normalised: a port remains part of the host. Both are empty if the URL is null or has no
    ``://``. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be '{ALLOW}' or '{BLOCK}'")
    rules = materialize(_canonicalise_rules(rules))
    # Deduplicate before the sweep to avoid skew: identical pages would share one range partition.
    grouped = pages.groupBy(
        "page_id", *(col.alias(name) for name, col in _parse_host_and_path().items())
    )
    distinct_pages = materialize(grouped.agg(F.count("*").alias("copies")))
    host_matches = with_prefix_stack(
        distinct_pages.select(
            F.struct("*").alias("item"), _host_key(F.col("host")).alias("key")
        ),
        rules.selectExpr("host_key AS prefix", "host_key AS entry").distinct(),
    )
    path_lookups = materialize(
        host_matches.select("item", F.explode_outer("stack").alias("host_key")).select(
            "item",
            _path_key(_string_or_empty("host_key"), F.col("item.path")).alias("key"),
        )
    )
    path_matches = with_prefix_stack(
        path_lookups,
        rules.select(
            _path_key(F.col("host_key"), F.col("path")).alias("prefix"), "entry"
        ),
    )
    best_matches = path_matches.groupBy(
        "item.page_id", "item.host", "item.path", "item.copies"
    ).agg(F.max(F.try_element_at("stack", F.lit(-1))).alias("winner"))
    return explode_copies(best_matches, "page_id", "host", "path").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`evaluate_urls` allows, with all their columns."""
    verdicts = evaluate_urls(pages, rules, default)
    blocked = verdicts.filter(F.col("verdict") == BLOCK).select("host", "path")
    keyed_pages = with_packed_row(pages, **_parse_host_and_path())
    return keyed_pages.join(blocked, ["host", "path"], "left_anti").select("row.*")
