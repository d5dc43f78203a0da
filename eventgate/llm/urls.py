"""URL filtering against allowlists and blocklists of any size.

Each URL is expanded into a few candidate lookup keys. A blocked Bloom filter (Putze et al., 2007) rejects nearly all
of them map-side. Only the remaining keys reach the exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

import operator
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.frames import stored, lookup_join

ALLOW, BLOCK = "allow", "block"
# A block has eight 64-bit words, and a key sets one bit in each. At 32 keys per block, the false positive rate is 0.1%.
MAX_BLOOM_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(utm_\w+|fbclid|gclid|msclkid)(=|\z)|^\z"
# Prefix for exact-URL keys. It cannot collide with a rule key, because a host cannot contain this character.
_EXACT_URL_MARKER = "#"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) with A-Z lowercased; empty if absent."""
    return _lower_ascii(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _part(url, 2)


def canonical_url(url: Column) -> Column:
    """Strip scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters; sort the query."""
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    parameters = F.sort_array(
        F.filter(
            F.split(_part(url, 3), "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER)
        )
    )
    query = F.when(F.size(parameters) > 0, F.array_join(parameters, "&"))
    return F.concat_ws("?", F.concat(host, F.rtrim(url_path(url), F.lit("/"))), query)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    url: str = "url",
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` (allow or block) to each page.

    ``rules`` has the columns host, path and verdict. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. Its name is the host and path concatenated. The longest name takes precedence, then the
    longest host, then block over allow. A page with no matching rule is blocked if its canonical URL matches an entry
    in the ``url`` column of ``blocked_urls``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Rules without a host or verdict are
    ignored, a null path matches all paths, and entries are deduplicated. Duplicate pages get the same verdict, and
    other columns are preserved. The Bloom filter is capped at ``max_blocks`` blocks; a larger list only sends more
    false positives to the join.
    """
    entries = stored(_build_rule_entries(rules, blocked_urls))
    urls = pages.select(F.col(url).alias("url")).filter(F.col("url").contains("://"))
    n_entries, host_depths, path_lengths = entries.agg(
        F.count("*"), F.collect_set("depth"), F.collect_set("length")
    ).first()
    candidates = apply_bloom_filter(
        _build_lookup_keys(urls, host_depths, path_lengths, blocked_urls is not None),
        entries,
        n_entries,
        max_blocks,
    )
    matches = lookup_join(
        candidates, F.col("key"), entries.select("key", "entry")
    ).filter(F.col("entry").isNotNull())
    verdicts = stored(
        matches.groupBy("url")
        .agg(F.max("entry").alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    parsed = pages.withColumns(
        {"host": url_host(F.col(url)), "path": url_path(F.col(url))}
    )
    return lookup_join(parsed, F.col(url), verdicts).withColumn(
        "verdict", F.coalesce("verdict", F.lit(ALLOW))
    )


def apply_bloom_filter(
    rows: DataFrame,
    entries: DataFrame,
    n_entries: int,
    max_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Keep the rows whose ``key`` passes a blocked Bloom filter built from ``entries``, without shuffling ``rows``."""
    n_blocks = min(n_entries // _KEYS_PER_BLOCK + 1, max_blocks)
    block_id = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(n_blocks))
    positions = (
        F.shiftright(F.xxhash64("key"), 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]
    blocks = entries.groupBy(block_id.alias("block")).agg(
        F.array(*map(F.bit_or, masks)).alias("words")
    )
    all_bits_set = reduce(
        operator.and_,
        (F.col("words")[word].bitwiseAND(mask) != 0 for word, mask in enumerate(masks)),
    )
    return rows.join(
        F.broadcast(blocks), (block_id == F.col("block")) & all_bits_set, "left_semi"
    )


def _build_rule_entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Build one row per lookup key, with an entry that sorts by precedence, the host label count and the path length."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule_name = F.concat(host, path)
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
    validated_verdict = verdict.otherwise(
        F.raise_error(f"A rule's verdict must be {ALLOW} or {BLOCK}.")
    )
    entries = rules.filter((host != "") & F.col("verdict").isNotNull()).select(
        rule_name.alias("key"),
        _rule_entry(rule_name, F.length(rule_name), F.length(host), validated_verdict),
        F.size(F.split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
    )
    if blocked_urls is not None:
        exact_url_entries = blocked_urls.filter(F.col("url").contains("://")).select(
            F.concat(F.lit(_EXACT_URL_MARKER), canonical_url(F.col("url"))).alias(
                "key"
            ),
            _rule_entry(F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(BLOCK)),
        )
        entries = entries.unionByName(exact_url_entries, allowMissingColumns=True)
    return entries.groupBy("key").agg(
        *(F.max(column).alias(column) for column in ("entry", "depth", "length"))
    )


def _rule_entry(
    rule: Column, length: Column, host_length: Column, verdict: Column
) -> Column:
    fields = (
        length.alias("length"),
        host_length.alias("host_length"),
        verdict.alias("verdict"),
        rule.alias("rule"),
    )
    return F.struct(*fields).alias("entry")


def _build_lookup_keys(
    urls: DataFrame,
    host_depths: list[int],
    path_lengths: list[int],
    include_exact_url: bool,
) -> DataFrame:
    """Expand each URL into host suffix + path prefix keys, using only the depths and lengths present in the rules."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    host_suffixes = F.array(
        *(F.substring_index(host, ".", -depth) for depth in host_depths)
    ).cast("array<string>")
    parsed = urls.select(url, url_host(url).alias("host"), url_path(url).alias("path"))
    keys = F.flatten(
        F.transform(
            F.array_distinct(host_suffixes),
            lambda suffix: F.transform(
                prefix_lengths, lambda n: F.concat(suffix, F.left(path, n))
            ),
        )
    )
    if include_exact_url:
        keys = F.array_append(
            keys, F.concat(F.lit(_EXACT_URL_MARKER), canonical_url(url))
        )
    return parsed.select(url, F.explode(keys).alias("key"))


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
