"""Filter URLs by allow/block rules and a domain blocklist, entirely within the JVM.

Each URL is expanded into the few lookup keys that a rule or blocked domain could match. A Bloom
filter cascade built over all such keys in the corpus gives exact membership tests, so the pages
need no join or shuffle, and skew from a dominant host adds no cost.
"""

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shopcensus.functions.logic import let
from shopcensus.llm.bloom_cascade import BloomCascade
from shopcensus.llm.frames import (
    nested_literal,
    make_struct,
    temp_column_name,
    with_fields,
)
from shopcensus.operators.joins import union_all
from shopcensus.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_LISTED = "listed"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _parse_url() -> Column:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return make_struct(host=_ascii_lower(host), path=path)


def _key(entry: Column) -> Column:
    # "#" is a safe separator because it cannot appear in a host or path.
    return concat_ws("#", entry["kind"], entry["host"], entry["path"])


def _rule_entries(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    """Normalise rules and blocked domains into distinct (`kind`, `host`, `path`) entries."""
    is_valid = col("verdict").isin(ALLOW, BLOCK)
    kind = when(is_valid, col("verdict")).when(
        ~is_valid, raise_error("a rule must allow or block")
    )
    entries = rules.select(kind, _ascii_lower("host"), coalesce("path", lit("")))
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(lit(_LISTED), _ascii_lower("domain"), lit(""))
        )
    return entries.toDF("kind", "host", "path").dropna().filter("host != ''").distinct()


def _entry_shapes(entries: DataFrame) -> Column:
    """Return the distinct (kind, host label count, path length) shapes as an array literal."""
    num_labels = size(split("host", r"\.")).alias("labels")
    path_length = length("path").alias("chars")
    shapes = sorted(
        entries.select("kind", num_labels, path_length).distinct().collect()
    )
    schema = "array<struct<kind: string, labels: int, chars: int>>"
    return nested_literal([shape.asDict() for shape in shapes], schema)


def _candidate_entries(shapes: Column) -> Column:
    """Build one candidate entry per shape from `host` and `path`, sortable by precedence."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        path = left("path", shape["chars"])
        lengths = {"chars": length(host) + length(path), "host_chars": length(host)}
        return make_struct(**lengths, kind=shape["kind"], host=host, path=path)

    return transform(shapes, build_candidate)


def _with_matching_entries(
    pages: DataFrame, output_col: str, entries: DataFrame, cascade_entries: int
) -> DataFrame:
    """Add each page's matching entries as `output_col`, probing one cascade at a time."""
    candidates = _candidate_entries(_entry_shapes(entries))
    universe = pages.select(explode(transform(candidates, _key)).alias("key"))
    keys = entries.select(_key(struct("*")).alias("key"))
    num_cascades = max(1, ceil(keys.count() / cascade_entries))

    def probe_cascade(bucket: int) -> Column:
        bucket_keys = keys.filter(pmod(F.hash("key"), lit(num_cascades)) == bucket)
        contains_key = BloomCascade.build(bucket_keys, universe).contains
        return F.filter(candidates, lambda entry: let(_key(entry), contains_key))

    probed = pages.withColumn(output_col, probe_cascade(0))
    if num_cascades == 1:
        return probed
    address = struct("host", "path")
    temp_col = temp_column_name(probed)
    hits = union_all(
        materialize(
            pages.select(address.alias("address"), explode(probe_cascade(bucket))),
            "hits",
        )
        for bucket in range(1, num_cascades)
    )
    by_address = hits.groupBy("address").agg(collect_set("col").alias("entries"))
    by_address = by_address.select(struct("*").alias(temp_col))
    extra_matches = col(temp_col)
    joined = probed.join(by_address, address == extra_matches["address"], "left")
    all_matches = concat(output_col, coalesce(extra_matches["entries"], array()))
    return joined.withColumn(output_col, all_matches).drop(temp_col)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    cascade_entries: int = 2_000_000,
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `verdict` and `blocked_domain` columns for each `url`.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lower-cased.
    The path follows it, up to "?" or "#". If the URL is null or has no "://", both are empty and
    the URL is allowed.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest match wins; ties go to the longer host, then to 'block'. If no
    rule matches, a URL is blocked when its host equals, or is a subdomain of, a `domain` in
    `blocked_domains`. A null rule path matches any path. Entries without a host or verdict are
    ignored, and duplicates are removed.

    A cascade is exact only for the rows of `pages`, so `pages` must be deterministic across reads.
    Each cascade holds about `cascade_entries` entries, and longer lists are split across several.
    Each additional cascade scans the URLs and materializes only its hits, which are joined back to
    the pages in a single join.

    Empty input gives an empty result. Other columns pass through, except that the added columns
    overwrite any of the same name.
    """
    entries = materialize(_rule_entries(rules, blocked_domains), "url-rules")
    matches_col = temp_column_name(pages)
    parsed = with_fields(pages, _parse_url(), ["host", "path"])
    rule = array_max(F.filter(matches_col, lambda entry: entry["kind"] != _LISTED))
    domain = array_max(F.filter(matches_col, lambda entry: entry["kind"] == _LISTED))[
        "host"
    ]
    verdict_cols = {
        "rule": concat(rule["host"], rule["path"]),
        "verdict": coalesce(
            rule["kind"], when(domain.isNull(), ALLOW).otherwise(BLOCK)
        ),
        "blocked_domain": domain,
    }
    return (
        _with_matching_entries(parsed, matches_col, entries, cascade_entries)
        .withColumns(verdict_cols)
        .drop(matches_col)
    )
