"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded SetSketch registers.

1. Sketch each text once and keep one representative per distinct shingle set.
2. Assign sets that match on all registers of a band to the same *bucket*.
3. Compare each set with one hub from its buckets. This connects most of each duplicate group with
   one comparison per document.
4. In buckets that remain skewed, e.g. due to a common passage, prune members with too much unique
   text to match any other. Compare the rest with the member that has the least unique text.
5. Where a bucket still has multiple components, compare each with all the others so that no edge is
   missed. This runs in tiles of bounded size and skips pairs within the bucket's largest component.

Candidates are first screened by the sketches' joint likelihood. Only then are their texts shuffled
and their full shingle sets compared. Candidate pairs are never materialized as rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from caseledger.llm import similarity_tiles as tiles
from caseledger.llm.batches import sanitize_text
from caseledger.llm.crowded_buckets import find_link_candidates
from caseledger.llm.similarity_tiles import Similarity
from caseledger.operators import skew
from caseledger.operators.components import connected_components
from caseledger.workspace import materialize_with_cleanup, materialize


def near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity(), block_size: int = 128
) -> DataFrame:
    """Assign each row to a near-duplicate group, using only ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (whether that is the row's own id). A null or blank text has no shingles or edges.
    Rows that share an id form one node with the edges of all their texts, and each gets an output
    row. A row with a null id has no edges and a null component, and is kept. Empty input gives
    empty output.

    A task compares two blocks of about ``block_size`` documents at a time. The block size does not
    affect the result.
    """
    compute_groups = partial(_find_groups, documents, similarity, block_size)
    return materialize_with_cleanup(
        documents.sparkSession, "near-duplicates", compute_groups
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the full rows kept by :func:`near_duplicates`, deduplicated by id and text."""
    id_counts = near_duplicates(documents, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = id_counts.filter(~col("kept") | (col("count") > 1)).select(
        "doc_id", "kept"
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    flagged = skew.adaptive_lookup(
        rows, duplicate_ids, ["doc_id"], "row.text", how="left"
    )
    unique_rows = flagged.filter(col("kept").isNull()).select("row.*")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    return unique_rows.union(
        flagged.filter("kept").select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _find_groups(
    documents: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    sketches = texts.mapInArrow(
        partial(tiles.sketch_texts, similarity), tiles.SKETCH_SCHEMA
    )
    sketches = materialize(sketches, "sketches")
    sets, duplicate_edges = _deduplicate_shingle_sets(sketches)
    members = materialize(
        _bucket_members(sets, similarity, block_size), "bucket-members"
    )
    candidates = sets.join(members.select("key").distinct(), "key")
    candidates = materialize(
        candidates.withColumn("component", col("doc_id")), "suspects"
    )
    candidate_texts = skew.semi_join(
        texts.select("key", "text"), candidates.select("key")
    )
    candidate_texts = materialize(candidate_texts.distinct(), "texts")
    edges = _find_bucket_edges(
        members, candidates, candidate_texts, similarity, block_size
    )
    return _with_component(
        sketches, connected_components(edges.union(duplicate_edges))
    ).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("component").eqNullSafe(col("doc_id")).alias("kept"),
    )


def _find_bucket_edges(
    members: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> DataFrame:
    """Find enough edges to connect all near duplicates that share a bucket."""
    find_edges = partial(_find_verified_edges, similarity, texts)
    components = connected_components(
        find_edges(sets, _build_hub_tiles(members, block_size))
    )
    sets = _with_component(sets, components)
    skewed_members = materialize(
        _get_skewed_bucket_members(members, sets, block_size), "crowds"
    )
    if not skewed_members.isEmpty():
        candidates = materialize(
            find_link_candidates(skewed_members, texts, similarity), "linkable"
        )
        members = members.join(
            skewed_members, ["key", "band"], "left_anti"
        ).unionByName(candidates)
        components = connected_components(
            components.union(find_edges(sets, _build_hub_tiles(candidates, block_size)))
        )
        sets = _with_component(sets, components)
    return components.union(
        find_edges(
            sets,
            _build_remaining_tiles(_join_component_labels(members, sets), block_size),
        )
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each shingle set, and edges to it from its duplicates."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative = F.min(struct("doc_id", "key", "n_shingles", "registers")).alias(
        "first"
    )
    sets = valid_sketches.groupBy("digest").agg(
        representative, count("*").alias("copies")
    )
    sets = materialize(sets.select("digest", "copies", "first.*"), "sets")
    duplicate_sets = sets.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("root")
    )
    edges = skew.adaptive_lookup(
        valid_sketches.select("digest", "doc_id"), duplicate_sets, ["digest"], "doc_id"
    )
    return sets, edges.select("doc_id", "root")


def _block_count(size: Column | str, block_size: int) -> Column:
    return ceil(try_divide(size, lit(block_size)))


def _bucket_members(
    sets: DataFrame, similarity: Similarity, block_size: int
) -> DataFrame:
    """Return members of non-singleton buckets, with bucket ``size`` and minimum key as ``hub``."""
    band_size = similarity.band_size
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_size + 1, band_size))
        for band in range(similarity.bands)
    ]
    banded = sets.select("key", posexplode(array(band_hashes)).alias("band", "bucket"))
    skewed_buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("key").alias("hub")
    )
    skewed_buckets = skewed_buckets.filter(col("size") > block_size)
    # Skewed buckets have precomputed stats, so their rows can be salted across window partitions.
    salt = pmod("key", _block_count("size", block_size))
    joined = skew.adaptive_lookup(banded, skewed_buckets, ["bucket"], "key", how="left")
    bucket_window = Window.partitionBy("bucket", "block")
    bucket_stats = {
        "size": coalesce("size", count("*").over(bucket_window)),
        "hub": coalesce("hub", F.min("key").over(bucket_window)),
    }
    members = joined.withColumn("block", salt).withColumns(bucket_stats)
    return members.filter(col("size") > 1).drop("block")


def _build_hub_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair each member with the hub it shares the most buckets with."""
    non_hubs = members.filter(col("key") != col("hub"))
    hub_counts = non_hubs.groupBy("key", "hub").agg(
        count("*").alias("n"), F.max("size").alias("size")
    )
    best_hubs = hub_counts.groupBy("key").agg(
        F.max(struct("n", "hub", "size")).alias("best")
    )
    tile_id = xxhash64("best.hub", pmod("key", _block_count("best.size", block_size)))
    sides = posexplode(array("key", "best.hub")).alias("side", "key")
    return best_hubs.select(
        tile_id.alias("tile"), lit(0).alias("band"), sides
    ).distinct()


def _join_component_labels(members: DataFrame, sets: DataFrame) -> DataFrame:
    labels = sets.select("key", "component", "n_shingles")
    return members.select("key", "band", "bucket").join(labels, "key")


def _find_multi_component_buckets(labelled_members: DataFrame) -> DataFrame:
    """Find buckets that contain multiple components.

    Returns the largest component as ``main``, its size, and the combined size of the others.
    """
    component_sizes = labelled_members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component"))["component"].alias("main"),
        F.max("count").alias("main_size"),
        (F.sum("count") - F.max("count")).alias("minor_size"),
    )
    return buckets.filter(col("minor_size") > 0)


def _get_skewed_bucket_members(
    members: DataFrame, sets: DataFrame, block_size: int
) -> DataFrame:
    """Return all members of buckets whose minor components together exceed one block."""
    large_bucket_members = _join_component_labels(
        members.filter(col("size") > block_size), sets
    )
    skewed_buckets = (
        _find_multi_component_buckets(large_bucket_members)
        .filter(col("minor_size") > block_size)
        .select("bucket")
    )
    return skew.adaptive_lookup(
        large_bucket_members, skewed_buckets, ["bucket"], spread_by="key"
    )


def _build_remaining_tiles(labelled_members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its main component."""
    unresolved_buckets = _find_multi_component_buckets(labelled_members).select(
        "bucket",
        "main",
        _block_count("main_size", block_size).alias("main_blocks"),
        _block_count("minor_size", block_size).alias("minor_blocks"),
    )
    # Minor-component blocks are numbered first, and only they are paired with every block.
    main_blocks = col("main_blocks")
    minor_blocks = col("minor_blocks")
    is_main = col("component") == col("main")
    block = when(is_main, minor_blocks + pmod("key", main_blocks))
    block = block.otherwise(pmod("key", minor_blocks))
    n_paired_blocks = minor_blocks + when(is_main, 0).otherwise(main_blocks)
    other_block = col("other")
    side = (
        when(block < other_block, tiles.LEFT)
        .when(block > other_block, tiles.RIGHT)
        .otherwise(tiles.BOTH)
    )
    tile_id = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    return (
        skew.salted_lookup(
            labelled_members, unresolved_buckets, ["bucket"], spread_by="key"
        )
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(tile_id.alias("tile"), "band", side.alias("side"), "key")
    )


def _find_verified_edges(
    similarity: Similarity, texts: DataFrame, sets: DataFrame, tile_members: DataFrame
) -> DataFrame:
    """Screen and verify each tile, returning edges between components with near duplicates."""
    return (
        tile_members.join(
            sets.select("key", "component", "n_shingles", "registers"), "key"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(partial(tiles.screen_tiles, similarity), tiles.CANDIDATE_SCHEMA)
        .join(texts, "key")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(tiles.verify_tiles, similarity), tiles.EDGE_SCHEMA)
    )
