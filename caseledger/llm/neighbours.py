"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Spark sorts the vectors along each curve by range partitioning. A query is scored against a window
of vectors on both sides of its position, and the candidates from all curves are merged by exact
score (Liao et al., 2001). The required window size depends on the data: it is small for clustered
vectors, and approaches the whole table for vectors spread uniformly over many dimensions. It is
therefore calibrated against an exact search on a bounded sample of the queries.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from caseledger.llm.batches import to_binary_array, iter_sorted_groups
from caseledger.llm.hilbert import ShiftedCurve
from caseledger.llm.top_scores import (
    NEIGHBOUR_SCHEMA,
    SHORTLIST_SCHEMA,
    as_matrix,
    merge_shortlists,
    build_shortlists,
)
from caseledger.operators import skew
from caseledger.workspace import materialize

_POINT_KEY_COLUMNS = ["id", "is_query", "variant"]
_CURVE_AXES = 8
_QUERY_BATCH_SIZE = 128
_QUERIES_PER_SALT = 1 << 15


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    curves: int = 4,
    target_recall: float = 0.96,
    calibration_queries: int = 256,
    block_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest vectors for each query.

    Both inputs must have ``vec_id`` and ``embedding`` columns.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id``, ``score`` (the inner product of the
    original vectors in double precision) and ``window``: the number of vectors searched on either
    side on each curve. This is the smallest window that achieves ``target_recall`` on a sample of
    ``calibration_queries`` queries, and is always wide enough for ``k`` results. A task holds
    ``block_size`` vectors in memory at a time, which does not affect the result.

    Ties are broken by the smaller id, and a query never matches its own id. Rows are dropped if
    their id or vector is null, or if the vector is empty, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. A duplicate id counts once, with the best score of
    its vectors. Other columns are ignored. The result is empty if either input is empty.
    """
    queries = _select_valid_vectors(queries, is_query=True)
    vectors = _select_valid_vectors(vectors, is_query=False)
    points = queries.union(vectors).dropDuplicates(_POINT_KEY_COLUMNS)
    is_vector = ~col("is_query")
    dimensions, max_norm, vector_count = points.agg(
        F.max(size("vector")),
        F.max(when(is_vector, _norm("vector"))),
        count_if(is_vector),
    ).first()
    sample = queries.orderBy(xxhash64(lit(seed), "id"), "variant").limit(
        calibration_queries
    )
    if not vector_count or not len(sample := sample.toArrow()):
        return points.sparkSession.createDataFrame(
            [], f"{NEIGHBOUR_SCHEMA}, window long"
        )

    rng = np.random.default_rng(seed)
    shifted_curves = [
        ShiftedCurve.random(dimensions + 1, _CURVE_AXES, rng) for _ in range(curves)
    ]
    hilbert_keys = points.mapInArrow(
        partial(_compute_hilbert_keys, shifted_curves, dimensions, max_norm),
        "id long, is_query boolean, variant long, curve int, key binary",
    )
    positions = materialize(
        _compute_curve_positions(hilbert_keys, vector_count), "curve-places"
    )
    ground_truth = _merge_top_k(
        vectors.mapInArrow(partial(_scan, sample, dimensions, k), SHORTLIST_SCHEMA), k
    )
    window = max(_calibrate_window(target_recall, ground_truth, positions), k + 1)
    candidates = (
        _assign_cells(positions, window, vector_count, block_size)
        .join(points, _POINT_KEY_COLUMNS)
        .select(explode("cells").alias("cell"), "is_query", "place", "id", "vector")
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query", "place")
        .mapInArrow(partial(_search_cells, dimensions, k, window), SHORTLIST_SCHEMA)
    )
    return _merge_top_k(candidates, k).withColumn("window", lit(window).cast("long"))


def _select_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return df.filter(is_valid).select(
        col("vec_id").cast("long").alias("id"),
        lit(is_query).alias("is_query"),
        xxhash64(vector).alias("variant"),
        vector.alias("vector"),
    )


def _norm(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: hypot(acc, x))


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(partial(merge_shortlists, k), NEIGHBOUR_SCHEMA)


def _compute_hilbert_keys(
    curves: list[ShiftedCurve],
    dimensions: int,
    longest: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each point's Hilbert key on every curve.

    Points are first mapped onto a unit sphere, where the maximum inner product corresponds to the
    minimum distance. ``longest`` is the maximum norm of the non-query vectors.
    """
    for batch in batches:
        matrix = as_matrix(batch["vector"], dimensions)
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        matrix /= np.where(
            is_query, np.hypot.reduce(matrix, axis=1, initial=0), longest
        )[:, None]
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(matrix).sum(axis=1), 0))
        augmented = np.column_stack([matrix, extra_coordinate])
        for curve_id, curve in enumerate(curves):
            keys = curve.keys(augmented)
            binary_keys = to_binary_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )
            curve_ids = pa.repeat(np.int32(curve_id), len(keys))
            yield batch.select(_POINT_KEY_COLUMNS).append_column(
                "curve", curve_ids
            ).append_column("key", binary_keys)


def _compute_curve_positions(hilbert_keys: DataFrame, vector_count: int) -> DataFrame:
    """Compute ``place``, the number of non-query vectors preceding each point on each curve."""
    # Including the id spreads duplicate keys across partitions. Within a key, queries sort first,
    # next to the smallest ids, which win ties.
    sort_keys = ["curve", "key", desc("is_query"), "id", "variant"]
    partitioned = hilbert_keys.repartitionByRange(*sort_keys).withColumn(
        "part", spark_partition_id()
    )
    partitioned = materialize(partitioned, "curve-ranges")
    sizes = dict(partitioned.groupBy("part").agg(count_if(~col("is_query"))).collect())
    offsets = [
        0,
        *accumulate(sizes.get(partition_id, 0) for partition_id in range(max(sizes))),
    ]
    preceding = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    global_position = get(lit(offsets), "part") + count_if(~col("is_query")).over(
        preceding
    )
    position = global_position - col("curve").cast("long") * vector_count
    return partitioned.select(*_POINT_KEY_COLUMNS, "curve", position.alias("place"))


def _calibrate_window(
    target_recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest window that achieves ``target_recall`` over all curves combined."""
    query_positions = positions.filter("is_query").select(
        col("id").alias("query_id"), "curve", "place"
    )
    vector_positions = positions.filter("not is_query").selectExpr(
        "id as vec_id", "curve", "place as vec_place"
    )
    offset = col("vec_place") - col("place")
    # Both broadcasts are small: a few rows per neighbour of the sampled queries.
    pairs = broadcast(ground_truth).join(query_positions, "query_id")
    pairs = broadcast(pairs).join(vector_positions, ["vec_id", "curve"])
    min_widths = pairs.groupBy("query_id", "vec_id").agg(
        F.min(greatest(offset + 1, -offset))
    )
    widths = sorted(width for *_, width in min_widths.collect())
    return widths[math.ceil(target_recall * len(widths)) - 1] if widths else 0


def _assign_cells(
    positions: DataFrame, window: int, vector_count: int, block_size: int
) -> DataFrame:
    """Assign each point to its ``cells`` on each curve.

    A cell is one block of a curve's vectors plus the queries whose windows overlap it. Hot blocks
    are salted: their vectors are replicated to every salt and their queries are split across salts.
    """
    radius = when(col("is_query"), window).otherwise(0)
    first_block = floor(greatest(col("place") - radius, lit(0)) / block_size)
    last_block = floor(least(col("place") + radius, lit(vector_count - 1)) / block_size)
    point_blocks = positions.withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    salt_count = ceil(count("*") / _QUERIES_PER_SALT).alias("lanes")
    salts_per_block = (
        point_blocks.filter("is_query").groupBy("curve", "block").agg(salt_count)
    )
    salts = when(col("is_query"), array(pmod(xxhash64("id"), "lanes")))
    salts = salts.otherwise(sequence(lit(0), col("lanes") - 1))
    cells = transform(salts, lambda salt: xxhash64("curve", "block", salt))
    joined = skew.adaptive_lookup(
        point_blocks, salts_per_block, ["curve", "block"], spread_by="id"
    )
    return joined.select(*_POINT_KEY_COLUMNS, "place", cells.alias("cells"))


def _scan(
    queries: pa.Table, dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run a brute-force search for a small set of queries, one batch of vectors at a time."""
    query_arrays = queries["id"].to_numpy(), as_matrix(
        queries["vector"].combine_chunks(), dimensions
    )
    for batch in batches:
        yield build_shortlists(
            *query_arrays,
            batch["id"].to_numpy(),
            as_matrix(batch["vector"], dimensions),
            k,
        )


def _search_cells(
    dimensions: int, k: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's vectors, which sort first, then score its queries in batches."""

    def to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        matrix = as_matrix(batch["vector"], dimensions)
        return batch["place"].to_numpy(), batch["id"].to_numpy(), matrix

    for _, chunks in iter_sorted_groups(batches, "cell"):
        vector_batches = []
        for chunk in chunks:
            vector_batches.append(chunk[: chunk["is_query"].false_count])
            positions, ids, vectors = to_arrays(pa.concat_batches(vector_batches))
            for start in range(len(vector_batches[-1]), len(chunk), _QUERY_BATCH_SIZE):
                centres, *query_arrays = to_arrays(
                    chunk[start : start + _QUERY_BATCH_SIZE]
                )
                span = slice(
                    *positions.searchsorted([centres[0] - window, centres[-1] + window])
                )
                if span.start < span.stop:
                    lower = centres[:, None] - window
                    upper = centres[:, None] + window
                    in_window = (positions[span] >= lower) & (positions[span] < upper)
                    yield build_shortlists(
                        *query_arrays, ids[span], vectors[span], k, in_window
                    )
