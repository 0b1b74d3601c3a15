"""Classify pages by URL against rules and blocklists that may be far too large to broadcast.

Each URL is expanded into a few lookup keys: its canonical form, and each combination of a host
suffix and a path prefix. A Bloom filter built on the rule and blocklist keys discards nearly all
lookup keys before any shuffle, and an exact hash join removes the remaining false positives.
No Python runs on the executors.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.documents import FINDINGS_BROADCAST_BYTES, unwrap_documents
from tillhouse.operators.joins import broadcast_if_small, fits_broadcast
from tillhouse.session import MaterializedSteps, materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[^&=]*", "fbclid", "gclid")

_HOT_KEYS = 10_000


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and
    fragment are removed, and the remaining query parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(url_path(url), lit("/"))
    ignored_pattern = f"^(({'|'.join(TRACKING_PARAMETERS)})(=.*)?)?$"
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(ignored_pattern),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_key: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` to ``pages`` based on ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest matching rule takes
    precedence, with ties broken by longer host and then by block over allow. If no rule matches, a
    page is blocked when it is ``listed``, meaning its canonical URL equals that of a ``url`` in
    ``blocklist``.

    A URL that is null or lacks ``://`` gets an empty host and path and is allowed. Rules without a
    host or a verdict are ignored, as are blocklist URLs without a host. A null rule path is treated
    as empty. Duplicate pages are each classified. The five output columns overwrite existing
    columns of the same name, and all other columns are preserved. Empty input returns no rows, and
    all pages are allowed if both the rules and the blocklist are empty.
    """
    entries = _build_rule_entries(rules)
    if blocklist is not None:
        blocklist_keys = (
            blocklist.select(_url_key(blocklist["url"]).alias("key"))
            .dropna()
            .distinct()
        )
        entries = entries.unionByName(blocklist_keys, allowMissingColumns=True)
    entries = materialize(entries)

    bloom = BlockedBloomFilter.build(entries, "key", bits_per_key)
    candidates = bloom.possible_hits(_build_probe_keys(pages, entries), "key")

    is_rule = isnotnull("verdict")
    precedence = struct(length("key"), "labels", "verdict", col("key").alias("rule"))
    best_rule = F.max(when(is_rule, precedence)).alias("best")
    with MaterializedSteps() as steps:
        key_matches = _find_exact_matches(candidates, entries, steps)
        url_matches = key_matches.groupBy("url").agg(
            best_rule, bool_or(~is_rule).alias("listed")
        )
        url_matches = materialize(
            url_matches.select("url", "best.rule", "best.verdict", "listed")
        )

    url = col("url")
    return unwrap_documents(
        _join_matches(pages.select(struct("*").alias("doc"), url), url_matches),
        host=url_host(url),
        path=url_path(url),
        rule=col("rule"),
        verdict=coalesce("verdict", when(col("listed"), BLOCK).otherwise(ALLOW)),
        listed=coalesce("listed", lit(False)),
    )


def _find_exact_matches(
    candidates: DataFrame, entries: DataFrame, steps: MaterializedSteps
) -> DataFrame:
    """Hash join ``candidates`` to ``entries`` to remove the Bloom filter's false positives.

    The join key can be heavily skewed: one rule may match a third of all pages. If ``entries`` is
    too large to broadcast, its most frequently probed rows are still broadcast to keep hot keys out
    of the shuffle.
    """
    if fits_broadcast(entries, FINDINGS_BROADCAST_BYTES):
        return candidates.join(broadcast(entries), "key")
    candidates = steps.store(candidates)
    hot_keys = (
        candidates.groupBy("key").count().orderBy(desc("count"), "key").limit(_HOT_KEYS)
    )
    hot_keys = broadcast_if_small(steps.store(hot_keys.select("key")))
    hot_entries = broadcast_if_small(
        steps.store(entries.join(hot_keys, "key", "left_semi"))
    )
    cold_matches = candidates.join(hot_keys, "key", "left_anti").join(
        entries.hint("shuffle_hash"), "key"
    )
    return candidates.join(hot_entries, "key").unionByName(cold_matches)


def _join_matches(rows: DataFrame, url_matches: DataFrame) -> DataFrame:
    """Left join ``rows`` to ``url_matches`` on ``url``.

    If the matches are too large to broadcast, a Bloom filter keeps rows that definitely have no
    match out of the shuffle.
    """
    if fits_broadcast(url_matches, FINDINGS_BROADCAST_BYTES):
        return rows.join(broadcast(url_matches), "url", "left")
    bloom = BlockedBloomFilter.build(url_matches, "url")
    joined = bloom.possible_hits(rows, "url").join(url_matches, "url", "left")
    return joined.unionByName(
        bloom.certain_misses(rows, "url"), allowMissingColumns=True
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    pattern = r"://([^/?#]*)([^?#]*)\??([^#]*)"
    return regexp_extract(coalesce(url, lit("")), pattern, group_index)


def _url_key(url: Column) -> Column:
    """Build a blocklist key. Hosts never contain ``?``, so it cannot collide with a rule key."""
    return concat(lit("?"), canonicalize_url(url))


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = translate("host", ascii_uppercase, ascii_lowercase)
    path = coalesce("path", lit(""))
    is_well_formed = host.rlike(r"\A[^/?#]+\z") & ((path == "") | path.startswith("/"))
    return (
        rules.where(is_well_formed & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("key"),
            (regexp_count(host, lit(r"\.")) + 1).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _build_probe_keys(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Explode each ``url`` into one row per lookup ``key``.

    Besides the blocklist key, keys are generated only for the host label counts and path lengths
    present in ``entries``. The size of each set is bounded by the length of the longest rule.
    """
    label_counts, path_lengths = entries.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    url = col("url")
    url_parts = pages.select(
        url, url_host(url).alias("host"), url_path(url).alias("path")
    )

    def build_substrings(sizes: list[int], substring_fn) -> Column:
        return array_distinct(
            transform(lit(sorted(sizes)).cast("array<int>"), substring_fn)
        )

    host_suffixes = build_substrings(
        label_counts,
        lambda n: call_function("substring_index", url_parts.host, lit("."), -n),
    )
    path_prefixes = build_substrings(path_lengths, lambda n: left("path", n))
    keys = flatten(
        transform(
            host_suffixes, lambda h: transform(path_prefixes, lambda p: concat(h, p))
        )
    )
    return url_parts.select(
        url, explode(array_append(keys, _url_key(url))).alias("key")
    )
