"""URL allowlist and blocklist filtering with a blocked Bloom filter, in pure Spark SQL.

Blocklisted URLs and rules are both converted to join keys. Each page probes the Bloom filter with
its few candidate keys, and only the possible hits go on to an exact join with the list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from caseledger.operators import skew
from caseledger.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# A key sets two bits in each of the four 64-bit words of one block (Putze et al., 2007).
_WORDS_PER_BLOCK = 4
_MAX_BLOCKS = 1 << 19

# Tracking query parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"
_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*\??([^#]*)"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(_extract_url_part(url, _HOST_PATTERN))


def extract_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, _PATH_PATTERN)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Scheme, user info, default port, ``www.``, fragment and tracking parameters are dropped, as are
    duplicate and trailing slashes. The remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        split(_extract_url_part(url, _QUERY_PATTERN), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as a DataFrame of at most 2^19 blocks (16 MiB of bits).

    The size cap makes it safe to broadcast. Further keys only increase the false positive rate.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: float = 12) -> "BloomFilter":
        """Build a Bloom filter from the ``key`` column."""
        block_count = min(
            int(keys.count() * bits_per_key / (64 * _WORDS_PER_BLOCK)) + 1, _MAX_BLOCKS
        )
        hashed_df = _with_bloom_block(keys.select("key"), block_count)
        words = [
            bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(_bloom_masks())
        ]
        return cls(hashed_df.groupBy("block_no").agg(*words), block_count)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``key`` is in the filter, plus false positives, without a shuffle."""
        joined_df = _with_bloom_block(df, self.block_count).join(
            broadcast(self.blocks), "block_no"
        )
        bit_checks = (
            col(f"word_{i}").bitwiseAND(mask) == mask
            for i, mask in enumerate(_bloom_masks())
        )
        return joined_df.filter(reduce(and_, bit_checks)).select(df.columns)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    bits_per_key: float = 12,
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each page's ``url`` by rules (``host``, ``path``, ``verdict``) and a blocklist.

    A rule matches its host and all subdomains if its path is a prefix of the page's path. The
    longest rule takes precedence; ties go to blocking rules, then to the rule that sorts last. If
    no rule matches, a page is blocked if its :func:`canonical_url` equals that of a ``url`` in
    ``blocked_urls``, and otherwise allowed.

    Returns only the ``carry`` columns, ``url``, ``host``, ``path``, ``rule`` (host and path, or
    null), ``listed`` and ``verdict`` for every row, including duplicates. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Rules without a host or a known
    verdict are ignored, and a rule with a null path matches all paths.
    """
    entries = _build_rule_entries(rules)
    rule_shapes = entries.select("labels", "path_length").distinct().collect()
    entries = entries.select("key", "ruling")
    if blocked_urls is not None:
        blocklist_keys = blocked_urls.select(_url_key(col("url")).alias("key")).dropna()
        entries = entries.unionByName(blocklist_keys, allowMissingColumns=True)
    entries = materialize(
        entries.groupBy("key").agg(F.max("ruling").alias("ruling")), "url-list"
    )

    url = col("url")
    # Salt the join so that the pages of a hot URL are spread across tasks, avoiding skew.
    parsed_pages = pages.select(
        struct(*carry).alias("carried"), url.cast("string")
    ).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "salt": pmod(xxhash64("carried"), lit(skew.num_salt_buckets(pages))),
        }
    )
    lookup_keys = array(
        _url_key(url), *(_page_lookup_key(*shape) for shape in rule_shapes)
    )
    probes = parsed_pages.select(
        "url", "salt", explode(lookup_keys).alias("key")
    ).dropna()
    candidates = BloomFilter.of(entries, bits_per_key).possible_hits(probes)
    hits = skew.adaptive_lookup(
        candidates, entries, ["key"], spread_by="salt", strategy="shuffle_hash"
    )
    url_matches = hits.groupBy("url", "salt").agg(
        F.max("ruling").alias("ruling"), bool_or(col("ruling").isNull()).alias("listed")
    )
    is_listed = coalesce("listed", lit(False))
    is_blocked = coalesce("ruling.blocks", is_listed)
    return parsed_pages.join(url_matches, ["url", "salt"], "left").select(
        "carried.*",
        "url",
        "host",
        "path",
        "ruling.rule",
        is_listed.alias("listed"),
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())


def _url_key(url: Column) -> Column:
    return concat(lit("="), canonical_url(url))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. ``?`` is a safe delimiter because no page's host contains it."""
    return concat(lit("*"), host, lit("?"), path)


def _page_lookup_key(label_count: int, path_length: int) -> Column:
    """Build the page's join key for rules of this shape; null if its path is too short."""
    host, path = col("host"), col("path")
    key = _rule_key(
        substring_index(host, ".", -label_count), substring(path, 1, path_length)
    )
    return when(length(path) >= path_length, key)


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    is_blocking = col("verdict") == BLOCK
    ranked_rule = struct(
        length(rule_name).alias("length"),
        is_blocking.alias("blocks"),
        rule_name.alias("rule"),
    )
    return rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _rule_key(host, path).alias("key"),
        ranked_rule.alias("ruling"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )


def _with_bloom_block(df: DataFrame, block_count: int) -> DataFrame:
    block_index = pmod(xxhash64(col("key_hash")), lit(block_count))
    return df.withColumn("key_hash", xxhash64("key")).withColumn(
        "block_no", block_index
    )


def _bloom_masks() -> list[Column]:
    """Return one bitmask per word of a block, setting the two bits selected by ``key_hash``."""

    def bit_mask(hash_index: int) -> Column:
        bit_position = (
            shiftrightunsigned("key_hash", 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    return [
        bit_mask(2 * word).bitwiseOR(bit_mask(2 * word + 1))
        for word in range(_WORDS_PER_BLOCK)
    ]
