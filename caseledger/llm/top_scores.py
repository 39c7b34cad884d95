"""Blockwise top-k inner product search, and merging of the per-block results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from caseledger.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_sorted_groups,
)

SHORTLIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def build_shortlists(
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    allowed: np.ndarray | bool = True,
) -> pa.RecordBatch:
    """Return each query's top ``k`` allowed vectors as :data:`SHORTLIST_SCHEMA` rows.

    Self-matches are excluded.
    """
    allowed = allowed & (query_ids[:, None] != vec_ids)
    approx_scores = np.where(allowed, queries @ vectors.T, -np.inf)
    # Leave room for duplicate ids, which are only removed when the shortlists are merged.
    limit = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids))
    # Rounding in a matrix product varies by position. Rescore every candidate above or within
    # tolerance of the cutoff using a fixed summation order, so identical vectors tie exactly.
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    min_score = np.partition(approx_scores, -limit, axis=1)[:, -limit] - tolerance
    query_idx, vector_idx = np.nonzero(allowed & ~(approx_scores < min_score[:, None]))
    scores = np.zeros(len(query_idx))
    for query_col, vector_col in zip(queries.T, vectors.T):
        scores += query_col[query_idx] * vector_col[vector_idx]
    counts = np.bincount(query_idx, minlength=len(queries))
    top_idx = np.lexsort((vec_ids[vector_idx], -scores, query_idx))[
        concat_ranges(0, counts) < limit
    ]
    offsets = lengths_to_offsets(np.minimum(counts, limit))
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_ids": pa.ListArray.from_arrays(offsets, vec_ids[vector_idx[top_idx]]),
            "scores": pa.ListArray.from_arrays(offsets, scores[top_idx]),
        }
    )


def merge_shortlists(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge shortlists sorted by query into each query's top ``k`` :data:`NEIGHBOUR_SCHEMA` rows."""
    results = []
    for query_id, query_batches in iter_sorted_groups(batches, "query_id"):
        vec_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        for batch in query_batches:
            vec_ids = np.append(vec_ids, batch["vec_ids"].flatten().to_numpy())
            scores = np.append(scores, batch["scores"].flatten().to_numpy())
            order = np.lexsort((vec_ids, -scores))
            top_idx = order[
                np.sort(np.unique(vec_ids[order], return_index=True)[1])[:k]
            ]
            vec_ids = vec_ids[top_idx]
            scores = scores[top_idx]
        results.append((query_id, vec_ids, scores))
        if len(results) == 1024:
            yield _to_ranked_batch(*zip(*results))
            results = []
    if results:
        yield _to_ranked_batch(*zip(*results))


def _to_ranked_batch(query_ids: tuple, vec_ids: tuple, scores: tuple) -> pa.RecordBatch:
    counts = np.array([len(neighbour_ids) for neighbour_ids in vec_ids], np.int64)
    return pa.record_batch(
        {
            "query_id": np.array(query_ids, np.int64)[parent_indices(counts)],
            "rank": concat_ranges(1, counts).astype(np.int32),
            "vec_id": np.concatenate(vec_ids),
            "score": np.concatenate(scores),
        }
    )
