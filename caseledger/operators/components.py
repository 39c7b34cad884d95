"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from caseledger.operators import skew
from caseledger.workspace import materialize

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map every ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    ``edges`` has two integer columns. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", alternate until only stars remain, which takes
    few iterations even for long chains. Before each iteration, edges are contracted per partition.
    """
    edges = _orient_edges(edges.toDF("node", "root"))
    while True:
        edges = materialize(edges.distinct(), "links")
        # Larger partitions allow more local contraction, so fill them up to the in-memory limit.
        num_partitions = edges.count() // links_in_memory + 1
        contracted = edges.coalesce(num_partitions).mapInArrow(
            lambda batches: _contract_partition_edges(batches, links_in_memory),
            "node long, root long",
        )
        edges = materialize(contracted, "links")
        if num_partitions == 1 or _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from the larger node to the smaller and drop self-loops."""
    return edges.filter(col("node") != col("root")).select(
        greatest("node", "root").cast("long").alias("node"),
        least("node", "root").cast("long").alias("root"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "beyond")
    joined = skew.salted_lookup(
        edges, min_neighbours, ["root"], spread_by="node", how="left"
    )
    return joined.select("node", coalesce("beyond", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbour_edges = skew.salted_lookup(
        edges, min_neighbours, ["node"], spread_by="root"
    ).select("root", "least")
    return _orient_edges(min_neighbours.union(neighbour_edges).toDF("node", "root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering roughly ``max_edges`` at a time."""
    buffer, num_buffered = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_edges):
            buffer.append(np.stack(batch.slice(start, max_edges).columns))
            num_buffered += buffer[-1].shape[1]
            if num_buffered >= max_edges:
                yield _compute_star_edges(np.hstack(buffer))
                buffer, num_buffered = [], 0
    if buffer:
        yield _compute_star_edges(np.hstack(buffer))


def _compute_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node in ``edges`` (a 2 by n array) to its component's smallest node."""
    nodes, indices = np.unique(edges, return_inverse=True)
    endpoints = indices.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root[is_leaf]]})
