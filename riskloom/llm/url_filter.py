"""URL filtering with host and path rules and a host blocklist, using Bloom filter cascades for lookups.

The cascades are built over every lookup key that the corpus's URLs can produce, so lookups are exact
and the pages themselves are neither joined nor shuffled. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bloom_cascade import MAX_BYTES, BloomCascade

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns parsed from ``url``. Both are empty if it has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def find_hosts_with_keywords(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Build a blocklist of the corpus's hosts that contain one of ``keywords`` as a complete alphabetic token."""
    hosts = with_host_and_path(pages.select("url")).select("host")
    keyword_array = F.array(*map(F.lit, keywords)).cast("array<string>")
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keyword_array)
    ).distinct()


class _UrlMatcher(NamedTuple):
    """Finds the longest entry matching a row's ``host`` and ``path``. Entry keys concatenate host and path."""

    shapes: list[tuple[int, int]]
    listed: BloomCascade

    @classmethod
    def build(cls, entries: DataFrame, urls: DataFrame, max_bytes: int) -> _UrlMatcher:
        # Collect at most one row per shape (host label count, path length), regardless of the number of entries.
        shapes = entries.select(
            F.size(F.split("host", r"\.")), F.length("path")
        ).distinct()
        empty_matcher = cls(sorted(map(tuple, shapes.collect())), BloomCascade(()))
        universe = urls.select(F.explode(empty_matcher.keys()))
        cascade = BloomCascade.build(
            entries.select(F.concat("host", "path")), universe, max_bytes
        )
        return empty_matcher._replace(listed=cascade)

    def keys(self) -> Column:
        """Return the lookup keys: a host suffix plus a path prefix for each entry shape, shortest hosts first."""
        keys = (
            F.concat(
                F.substring_index("host", ".", -num_labels),
                F.substring("path", 1, path_length),
            )
            for num_labels, path_length in self.shapes
        )
        return F.array_distinct(F.array(*keys).cast("array<string>"))

    def longest(self) -> Column:
        matches = F.filter(self.keys(), lambda key: self.listed.contains(key))
        return F.array_max(
            F.transform(
                matches, lambda key, idx: F.struct(F.length(key), idx, key.alias("key"))
            )
        ).key


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_host`` and ``verdict`` (allow or block) to a table with ``url``.

    ``rules`` has ``host``, ``path`` (empty, or starting with a slash) and ``verdict``. A rule matches its
    host and all subdomains if its path is a prefix of the URL's path. The longest match takes precedence, with
    ties broken by the longer host. A rule listed with both verdicts blocks. If no rule matches, a URL is
    blocked if its ``host`` or a parent domain is in ``blocked_hosts``. Entries without a host are ignored.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rows are evaluated
    independently, regardless of length or other columns. Existing columns with an output name are overwritten.
    ``max_bytes`` limits the size of each cascade.
    """
    urls = with_host_and_path(pages)
    host = _ascii_lower("host").alias("host")
    has_host = F.col("host") != ""
    rules = rules.filter(has_host).select(
        host, F.coalesce("path", F.lit("")).alias("path"), "verdict"
    )
    rule_matcher = _UrlMatcher.build(rules, urls, max_bytes)
    host_matcher = _UrlMatcher.build(
        blocked_hosts.filter(has_host).select(host, F.lit("").alias("path")),
        urls,
        max_bytes,
    )
    key = F.concat("host", "path")
    block_rules = BloomCascade.build(
        rules.filter(F.col("verdict") == "block").select(key),
        rules.select(key),
        max_bytes,
    )

    matched = urls.withColumns(
        {"rule": rule_matcher.longest(), "blocked_host": host_matcher.longest()}
    )
    rule = F.col("rule")
    is_blocked = F.when(rule.isNotNull(), block_rules.contains(rule)).otherwise(
        F.col("blocked_host").isNotNull()
    )
    return matched.withColumn("verdict", F.when(is_blocked, "block").otherwise("allow"))
