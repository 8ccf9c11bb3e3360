"""Allow or block URLs using rules and a domain blocklist, without joining the pages to either.

Each URL expands to candidate keys, each a host suffix plus a path prefix. The keys of all pages
form the universe of a Bloom filter cascade over the entries, which gives exact membership tests
inside the query plan. The pages are never shuffled, so a hot host causes no skew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    from_json,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from cupel.llm.bloom_cascade import BloomCascade
from cupel.llm.corpus import unique_column_name
from cupel.storage import materialize

# Target number of entries per cascade. Longer lists are sharded and take one pass per shard.
ENTRIES_PER_CASCADE = 1_000_000

# Entry kinds. Ties between rules of equal length go to the kind that sorts last.
_ALLOW = "allow"
_BLOCK = "block"
_LISTED = "listed"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    return _ascii_lower(coalesce(regexp_extract(url, r"://([^/?#]*)", 1), lit("")))


def extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def _build_filter_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Combine valid rules and blocked domains into distinct ``(kind, host, path)`` entries."""
    rule_entries = rules.filter(col("verdict").isin(_ALLOW, _BLOCK)).select(
        col("verdict").alias("kind"), "host", coalesce("path", lit("")).alias("path")
    )
    entries = rule_entries.union(
        blocked_domains.select(lit(_LISTED), "domain", lit(""))
    )
    entries = entries.filter("host != '' AND (path = '' OR path LIKE '/%')")
    return entries.withColumn("host", _ascii_lower(col("host"))).distinct()


def _entry_key(kind: Column, scope: Column) -> Column:
    return concat_ws(" ", kind, scope)


def _find_matching_entries(pages: DataFrame, entries: DataFrame) -> Column:
    """Return the entries that match each page, as an array of ``(length, kind, scope)``."""
    # Only check the host depths and path lengths that occur in the entries.
    shape = struct(
        "kind",
        size(split("host", r"\.")).alias("depth"),
        length("path").alias("length"),
    )
    shapes_json = entries.agg(to_json(collect_set(shape))).first()[0]

    def build_candidate(shape: Column) -> Column:
        suffix = call_function(
            "substring_index", col("host"), lit("."), -shape["depth"]
        )
        scope = concat(suffix, left("path", shape["length"]))
        return struct(
            length(scope).alias("length"), shape["kind"], scope.alias("scope")
        )

    shapes_schema = "array<struct<kind: string, depth: int, length: int>>"
    candidates = transform(from_json(lit(shapes_json), shapes_schema), build_candidate)
    universe = pages.select(inline(candidates))
    cascade = BloomCascade.of(
        entries.select(_entry_key(col("kind"), concat("host", "path")).alias("key")),
        universe.select(_entry_key(col("kind"), col("scope")).alias("key")),
    )
    return F.filter(
        candidates, lambda x: cascade.contains(_entry_key(x["kind"], x["scope"]))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    entries_per_cascade: int = ENTRIES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed_domain`` for each ``url``.

    ``rules`` has columns ``(verdict, host, path)``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest matching ``rule`` (host plus path) applies,
    and ties resolve to block. If no rule matches, a page is blocked when its host falls under a
    ``domain`` in ``blocked_domains``, and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Rows are
    classified independently, regardless of length or duplicates. Entries without a host or a known
    verdict are ignored, a null path is treated as empty, and either table may be empty. Existing
    columns with the five output names are overwritten; all others pass through.
    """
    entries = materialize(_build_filter_entries(rules, blocked_domains))
    n_shards = entries.count() // entries_per_cascade + 1
    matches_col = unique_column_name(pages, "fitting")
    pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    for shard_id in range(n_shards):
        pages = materialize(pages) if shard_id else pages
        shard = entries.filter(
            pmod(xxhash64(*entries.columns), lit(n_shards)) == shard_id
        )
        matches = _find_matching_entries(pages, shard)
        pages = pages.withColumn(
            matches_col, concat(matches_col, matches) if shard_id else matches
        )

    rule = array_max(F.filter(matches_col, lambda entry: entry["kind"] != _LISTED))
    blocklist_match = array_max(
        F.filter(matches_col, lambda entry: entry["kind"] == _LISTED)
    )
    verdict = coalesce(
        rule["kind"], when(blocklist_match.isNull(), _ALLOW).otherwise(_BLOCK)
    )
    results = {
        "rule": rule["scope"],
        "verdict": verdict,
        "listed_domain": blocklist_match["scope"],
    }
    return pages.withColumns(results).drop(matches_col)
