"""Skew-resistant joins and ordered window functions that stay parallel on hot keys."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    percentile_approx,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from caseledger.functions.evaluation import any_of
from caseledger.functions.numbers import zero_if_null
from caseledger.workspace import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_MIN_SALT_BUCKETS = 32
_MAX_SALT_BUCKETS = 4096
_MAX_RANGES = 16


def num_salt_buckets(df: DataFrame) -> int:
    """Return the number of buckets to split a hot key into: a few per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(4 * num_partitions, _MIN_SALT_BUCKETS), _MAX_SALT_BUCKETS)


def _with_salt(df: DataFrame, spread_by: str, salt_col: str) -> DataFrame:
    return df.withColumn(salt_col, pmod(xxhash64(spread_by), lit(num_salt_buckets(df))))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Rows are salted by a column that varies within a key, and each lookup row is replicated only
    to the salts present for its key. The salt is derived from the data, so task retries are
    deterministic.
    """
    salted = _with_salt(df, spread_by, "_salt")
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _uncompressed_bytes() -> Column:
    """Return an aggregate estimating uncompressed size, used to decide whether to broadcast."""
    return zero_if_null(F.sum(octet_length(to_json(struct("*")))))


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    limit: int = BROADCAST_LIMIT_BYTES,
    sorted_by: Sequence[str] = (),
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality.

    Used to look up a micro-batch's keys in a large stored table. Keys that fit in ``limit`` bytes
    are broadcast to avoid shuffling the table. In that case, range predicates on the files' sort
    columns (``sorted_by``) are also pushed down so that the scan skips non-matching pages.
    """
    aliased_keys = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in keys_df.columns]
    if keys_df.agg(_uncompressed_bytes()).first()[0] > limit:
        return df.join(aliased_keys.distinct(), join_condition, "left_semi")
    if pushdown_cols := [name for name in sorted_by if name in keys_df.columns]:
        key_values = keys_df.select(pushdown_cols).toArrow()
        for name in pushdown_cols:
            df = df.filter(_range_predicate(col(name), key_values[name]))
    return df.join(broadcast(aliased_keys), join_condition, "left_semi")


def _range_predicate(column: Column, key_values: pa.ChunkedArray) -> Column:
    """Build a predicate that covers all ``key_values`` with a few ranges.

    Integers and dates are split at their widest gaps.
    """
    is_string = pa.types.is_string(key_values.type)
    if not (
        is_string
        or pa.types.is_integer(key_values.type)
        or pa.types.is_date(key_values.type)
    ):
        return lit(True)
    values = key_values.unique().drop_null().sort()
    if is_string:
        boundaries = np.linspace(0, len(values), _MAX_RANGES + 1).astype(int)
    else:
        gaps = np.diff(values.to_numpy(zero_copy_only=False).astype(float))
        boundaries = [0, *(np.argsort(-gaps)[: _MAX_RANGES - 1] + 1), len(values)]
    spans = pairwise(sorted(set(boundaries)))
    ranges = [
        column.between(values[lo].as_py(), values[hi - 1].as_py()) for lo, hi in spans
    ]
    return any_of(ranges + [column.isNull()] * (key_values.null_count > 0))


def adaptive_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    limit: int = BROADCAST_LIMIT_BYTES,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if it fits in ``limit`` bytes, else use :func:`salted_lookup`.

    ``strategy`` is the join hint used when the lookup table is too large to broadcast.
    """
    lookup_df = materialize(lookup_df, "lookup")
    if lookup_df.agg(_uncompressed_bytes()).first()[0] <= limit:
        return df.join(broadcast(lookup_df), list(keys), how)
    # Repetitive data compresses so well that, without a hint, Spark could auto-broadcast it.
    return salted_lookup(df, lookup_df.hint(strategy), keys, spread_by, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner-join two possibly skewed DataFrames, salting each by its ``spread_by`` column."""
    left = _with_salt(left, spread_by[0], "_left_salt")
    right = _with_salt(right, spread_by[1], "_right_salt")
    left_keys = [*keys, "_left_salt"]
    right_keys = [*keys, "_right_salt"]
    salt_pairs = (
        left.select(left_keys)
        .distinct()
        .join(right.select(right_keys).distinct(), list(keys))
    )
    return (
        left.join(salt_pairs, left_keys)
        .join(right, right_keys)
        .drop("_left_salt", "_right_salt")
    )


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal in a single JVM call rather than one call per element."""
    return expr(f"array({', '.join(map(str, values))})").cast(f"array<{element_type}>")


def quantile_boundaries(column: str, num_buckets: int) -> Column:
    """Return an aggregate for the boundaries that split a column into similarly sized buckets."""
    fractions = _array_literal(
        (i / num_buckets for i in range(1, num_buckets)), "double"
    )
    return percentile_approx(column, fractions, max(10 * num_buckets, 1000))


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are less than ``value``, using binary search."""
    boundary_array = _array_literal(boundaries, "bigint")
    steps = [1 << bit for bit in reversed(range(max(len(boundaries).bit_length(), 1)))]

    def advance(acc: Column, step: Column) -> Column:
        return when(get(boundary_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(lit(steps), lit(0), advance)


def with_global_rank(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Add a 1-based global rank by a unique integer column, computed in parallel range buckets."""
    boundaries = sorted(
        set(
            df.agg(quantile_boundaries(order_col, num_salt_buckets(df))).first()[0]
            or []
        )
    )
    bucketed = df.withColumn("_slice", bucket_index(col(order_col), boundaries))
    bucket_sizes = dict(bucketed.groupBy("_slice").count().collect())
    offsets = [
        0,
        *accumulate(bucket_sizes.get(bucket, 0) for bucket in range(len(boundaries))),
    ]
    local_rank = row_number().over(Window.partitionBy("_slice").orderBy(order_col))
    rank = get(_array_literal(offsets, "bigint"), "_slice") + local_rank
    return bucketed.withColumn(rank_col, rank).drop("_slice")


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per range bucket of a key and then merged.

    ``over`` applies the window function. ``summarise`` takes the value and order columns and
    aggregates a bucket to the single value that other buckets need. ``stitch`` merges a row's
    bucket-local result with the result of ``over`` across the bucket summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    stitch: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_scan(value: Column) -> WindowScan:
    """Build a scan for the previous row's ``value`` within a key. Values must not be null."""
    return WindowScan(value, lambda v, window: lag(v).over(window), max_by, coalesce)


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's ``value`` within a key. Values must not be null."""
    return WindowScan(value, lambda v, window: lead(v).over(window), min_by, coalesce)


def preceding_max_scan(value: Column) -> WindowScan:
    """Build a scan for the maximum over a key's preceding rows."""
    return WindowScan(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def preceding_sum_scan(value: Column) -> WindowScan:
    """Build a scan for the sum over a key's preceding rows, or zero if there are none."""
    return WindowScan(
        value,
        lambda v, window: zero_if_null(F.sum(v).over(_preceding_rows(window))),
        lambda v, _: F.sum(v),
        lambda local_sum, carry: local_sum + zero_if_null(carry),
    )


def total_sum_scan(value: Column) -> WindowScan:
    """Build a scan for the sum over all rows of a key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        value,
        lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def with_window_scans(
    df: DataFrame, keys: Sequence[str], order_col: str, **scans: WindowScan
) -> DataFrame:
    """Add window columns per key, ordered by ``order_col``, splitting hot keys across tasks.

    Keys must not be null, and ``order_col`` must be an integer column that is unique within a key.
    A first pass uses sketches to find hot keys and range boundaries on ``order_col``. Hot keys are
    then processed in buckets, and one summary row per bucket propagates results across the
    boundaries. The sketches affect only load balancing, never the result.
    """
    hot_keys, boundaries = _find_hot_keys_and_boundaries(df, keys, order_col)
    is_hot = xxhash64(*keys).isin(hot_keys)
    bucket_id = when(is_hot, bucket_index(col(order_col), boundaries)).otherwise(0)
    bucketed = df.withColumn("_slice", bucket_id)
    bucket_keys = [*keys, "_slice"]

    bucket_window = Window.partitionBy(bucket_keys).orderBy(order_col)
    partials = bucketed.withColumns(
        {name: scan.over(scan.value, bucket_window) for name, scan in scans.items()}
    )
    if not hot_keys:
        return partials.drop("_slice")

    summaries = (
        bucketed.filter(is_hot)
        .groupBy(bucket_keys)
        .agg(
            *(
                scan.summarise(scan.value, col(order_col)).alias(name)
                for name, scan in scans.items()
            )
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    carry = struct(
        [scan.over(col(name), key_window).alias(name) for name, scan in scans.items()]
    )
    joined = partials.join(
        summaries.select(*bucket_keys, carry.alias("_carried")), bucket_keys, "left"
    )
    merged_cols = {
        name: scan.stitch(col(name), col("_carried")[name])
        for name, scan in scans.items()
    }
    return joined.withColumns(merged_cols).select(*df.columns, *scans)


def _find_hot_keys_and_boundaries(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> tuple[list[int], list[int]]:
    """Return hashes of the keys exceeding one bucket's share of rows, and the bucket boundaries."""
    num_buckets = num_salt_buckets(df)
    row_count, top_keys, boundaries = (
        df.select(xxhash64(*keys).alias("_key"), order_col)
        .agg(
            F.count("*"),
            expr(f"approx_top_k(_key, {num_buckets}, {16 * num_buckets})"),
            quantile_boundaries(order_col, num_buckets),
        )
        .first()
    )
    hot_keys = [
        key for key, count in top_keys or [] if count > max(row_count / num_buckets, 1)
    ]
    return hot_keys, sorted(set(boundaries or []))
