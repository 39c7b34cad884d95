"""Exact k-nearest-neighbour search over location profiles, without a cross join.

First, each profile uses its neighbours along a Z-order curve to get a search radius guaranteed to
contain enough peers. It is then joined with the few grid cells that overlap this radius. The cell
size is close to the radius, so candidate sets stay small in both dense and sparse regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    floor,
    get,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from caseledger.models.linear import clamp, distance, total
from caseledger.models.profiles import FEATURES
from caseledger.operators import skew
from caseledger.workspace import materialize

_CELL_COLUMNS = [f"cell_{name}" for name in FEATURES]
_MIN_CELL_SIZE = 2.0**-42
_DISTANCE_UPPER_BOUND = 2.0**33

# For Z-ordering, standardised values are clamped to this extent and quantised to three 15-bit words.
_CURVE_EXTENT = 8
_CURVE_WORDS = 3
_BITS_PER_WORD = 15


def nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each location's ``k`` nearest neighbours, excluding itself, ranked by distance."""
    # Identical profiles share one search, and no search needs more than k + 1 of the duplicates.
    num_neighbours = k + 1
    duplicates_window = Window.partitionBy(*FEATURES).orderBy("location")
    candidates = profiles.withColumn("copy_no", row_number().over(duplicates_window))
    with_radius = _with_search_radius(
        candidates.filter(col("copy_no") <= num_neighbours), num_neighbours
    )
    nearest = _nearest_within_radius(
        materialize(with_radius, "peer-candidates"), num_neighbours
    )
    peers = F.filter("nearest", lambda neighbour: neighbour["peer"] != col("location"))
    return (
        skew.salted_lookup(profiles, nearest, FEATURES, spread_by="location")
        .select("location", posexplode(F.slice(peers, 1, k)).alias("index", "found"))
        .select(
            "location",
            (col("index") + 1).alias("rank_no"),
            "found.peer",
            "found.distance",
        )
    )


def _z_order_code() -> Column:
    """Return a profile's Z-order code as a struct of integers, most significant first."""
    scale = (2 ** (_CURVE_WORDS * _BITS_PER_WORD) - 1) / (2 * _CURVE_EXTENT)
    coordinates = [
        floor((clamp(col(name), -_CURVE_EXTENT, _CURVE_EXTENT) + _CURVE_EXTENT) * scale)
        for name in FEATURES
    ]

    def interleave_bits(word: int) -> Column:
        mask = 2**_BITS_PER_WORD - 1
        parts = (
            shiftright(c, word * _BITS_PER_WORD).bitwiseAND(mask) for c in coordinates
        )
        # Parsing binary digits in a larger base spaces the bits out, leaving room for other axes.
        spread_bits = (
            conv(F.bin(part), 2 ** len(FEATURES), 10).cast("long") for part in parts
        )
        return total(shiftleft(bits, axis) for axis, bits in enumerate(spread_bits))

    return struct([interleave_bits(word) for word in reversed(range(_CURVE_WORDS))])


def _distance_to(point: Column) -> Column:
    return distance(map(col, FEATURES), (point[name] for name in FEATURES))


def _with_search_radius(candidates: DataFrame, num_neighbours: int) -> DataFrame:
    """Add a ``radius`` covering ``num_neighbours`` candidates (or all) and its grid ``level``."""
    half_window = 4 * num_neighbours
    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("position")
        .rowsBetween(-half_window, half_window)
    )
    distances = sort_array(transform("nearby", _distance_to))
    radius = coalesce(get(distances, num_neighbours - 1), lit(_DISTANCE_UPPER_BOUND))
    return (
        candidates.withColumn("position", _z_order_code())
        # Any partitioning of the curve gives valid radii, so Spark may choose the range boundaries.
        .repartitionByRange("position")
        .withColumn("stretch", spark_partition_id())
        .withColumn("nearby", collect_list(struct(*FEATURES)).over(curve_window))
        .withColumn("radius", radius * (1 + 1e-9) + _MIN_CELL_SIZE)
        .withColumn("level", ceil(log2("radius")).cast("int"))
        .drop("position", "stretch", "nearby")
    )


def _nearest_within_radius(candidates: DataFrame, num_neighbours: int) -> DataFrame:
    """Return the sorted ``nearest`` candidates per distinct profile, its own locations included."""
    levels = candidates.agg(collect_set("level")).first()[0]
    cell_size = F.pow(2, "level")
    radius = col("radius")
    grid_index = candidates.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        col("location").alias("peer"),
        struct(*FEATURES).alias("point"),
        "level",
        *(
            floor(col(name) / cell_size).alias(cell)
            for name, cell in zip(FEATURES, _CELL_COLUMNS)
        ),
    )
    probes = candidates.filter(col("copy_no") == 1)
    for name, cell in zip(FEATURES, _CELL_COLUMNS):
        min_cell, max_cell = (
            floor((col(name) + sign * radius) / cell_size) for sign in (-1, 1)
        )
        probes = probes.withColumn(cell, explode(sequence(min_cell, max_cell)))
    distance_window = Window.partitionBy(*FEATURES).orderBy("distance", "peer")
    return (
        skew.salted_join(
            probes,
            grid_index,
            ["level", *_CELL_COLUMNS],
            spread_by=("location", "peer"),
        )
        .withColumn("distance", _distance_to(col("point")))
        .filter(col("distance") <= radius)
        .withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= num_neighbours)
        .groupBy(*FEATURES)
        .agg(sort_array(collect_list(struct("distance", "peer"))).alias("nearest"))
    )
