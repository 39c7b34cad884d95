"""Executor-side steps of near-duplicate detection: sketching, screening and verification.

Documents are compared in *tiles* of bounded size. A tile either pairs its :data:`LEFT` members with
its :data:`RIGHT` members, or contains only :data:`BOTH` members, which are compared pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from caseledger.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
    to_utf8_buffer,
)
from caseledger.llm.set_sketch import SetSketch
from caseledger.llm.words import lower_ascii, split_words, window_hashes

LEFT, RIGHT, BOTH = 0, 1, 2

SKETCH_SCHEMA = (
    "doc_id long, key long, n_shingles long, digest binary, registers binary"
)
CANDIDATE_SCHEMA = "tile long, key long, component long, partners array<long>"
EDGE_SCHEMA = "node long, root long"

_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and LSH banding parameters for near-duplicate detection.

    Each text becomes a set of ASCII-lowercased shingles of ``shingle_words`` words; a shorter text
    is a single shingle. Two sets match if their Jaccard similarity is at least ``percent`` percent.
    With the default bands, the probability that a pair shares no band is 5e-6 at exactly 80%
    similarity and 1e-8 at 85%.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_size: int = 6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.band_size <= 8
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def sketch(self) -> SetSketch:
        """The sketch configuration, with ``band_size`` registers per band."""
        return SetSketch(self.bands * self.band_size)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        data, offsets = to_utf8_buffer(texts)
        words = split_words(lower_ascii(data), offsets)
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        hashes = window_hashes(words, self.shingle_words, counts)
        split_offsets = lengths_to_offsets(counts)[1:-1]
        for doc_hashes in np.split(hashes, split_offsets):
            doc_hashes.sort()
        distinct_idx = np.flatnonzero(run_start_mask(hashes, parent_indices(counts)))
        return np.split(
            hashes[distinct_idx], np.searchsorted(distinct_idx, split_offsets)
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)


def sketch_texts(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map ``doc_id``, ``key`` and ``text`` to :data:`SKETCH_SCHEMA`; equal sets share a digest."""
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        registers = similarity.sketch.registers(np.concatenate(shingle_sets), sizes)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": sizes,
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "registers": [sketch.tobytes() for sketch in registers],
            }
        )


def screen_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter tile members to those whose sketches indicate a possible match.

    Input must be sorted by ``tile`` and ``side``. Each remaining member is emitted once as a
    :data:`CANDIDATE_SCHEMA` row, listing the keys of its candidate matches later in the tile.
    """
    for members in _rebatch_by_tile(batches):
        left, right = np.hstack(list(_iter_candidate_pairs(similarity, members)))
        partner_counts = np.bincount(left, minlength=len(members))
        partners = pa.ListArray.from_arrays(
            lengths_to_offsets(partner_counts), members["key"].take(right)
        )
        candidates = members.select(["tile", "key", "component"]).append_column(
            "partners", partners
        )
        yield candidates.filter(
            partner_counts + np.bincount(right, minlength=len(members)) > 0
        )


def verify_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity and emit :data:`EDGE_SCHEMA` rows.

    Input must be sorted by ``tile`` and include ``text``. Pairs that are already connected are
    skipped, so the edges between a tile's components form a forest.
    """

    def iter_members() -> Iterator[tuple]:
        for batch in slice_batches(batches):
            columns = (batch[name].to_pylist() for name in ("tile", "key", "component"))
            partners = batch["partners"].to_numpy(zero_copy_only=False)
            yield from zip(*columns, partners, similarity.shingle_sets(batch["text"]))

    edges = []
    for _, tile in groupby(iter_members(), itemgetter(0)):
        edges += _forest(similarity, {key: rest for _, key, *rest in tile})
        if len(edges) >= _PAIR_BATCH_SIZE:
            yield _to_edge_batch(edges)
            edges = []
    yield _to_edge_batch(edges)


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"node": nodes, "root": roots})


def _forest(similarity: Similarity, members: dict[int, list]) -> list[tuple[int, int]]:
    parents = {}

    def find_root(component: int) -> int:
        while component in parents:
            parent = parents[component]
            parents[component] = parents.get(parent, parent)
            component = parent
        return component

    for component, partners, shingles in members.values():
        for partner in partners.tolist():
            partner_component, _, partner_shingles = members[partner]
            root = find_root(component)
            partner_root = find_root(partner_component)
            if root != partner_root and similarity.links(shingles, partner_shingles):
                parents[max(root, partner_root)] = min(root, partner_root)
    return list(parents.items())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        if last_tile_start := int(tiles.searchsorted(tiles[-1])):
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(
    similarity: Similarity, members: pa.RecordBatch
) -> Iterator[np.ndarray]:
    component, sizes, band = (
        members[c].to_numpy() for c in ("component", "n_shingles", "band")
    )
    registers = to_utf8_buffer(members["registers"])[0].reshape(len(members), -1)
    padded = np.zeros((len(members), similarity.bands, 8), np.uint8)
    padded[:, :, : similarity.band_size] = registers.reshape(
        len(members), similarity.bands, -1
    )
    band_values = padded.view(np.uint64)[:, :, 0]
    for pairs in _iter_tile_pairs(
        members["tile"].to_numpy(), members["side"].to_numpy()
    ):
        size_mask = 100 * sizes[pairs].min(axis=0) >= similarity.percent * sizes[
            pairs
        ].max(axis=0)
        left, right = pairs = pairs[
            :, size_mask & (component[pairs[0]] != component[pairs[1]])
        ]
        # A pair appears in every band it shares; deduplicate by keeping only the first such band.
        first_shared_band = (band_values[left] == band_values[right]).argmax(axis=1)
        left, right = pairs = pairs[:, first_shared_band >= band[left]]
        likelihood = similarity.sketch.compare(
            registers[left], registers[right], *sizes[pairs]
        )
        yield pairs[:, likelihood.may_reach(similarity.percent / 100)]


def _iter_tile_pairs(tile: np.ndarray, side: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of the pairs to compare, as ``(2, n)`` arrays of bounded size."""
    tile_base = 3 * np.cumsum(run_start_mask(tile))
    right_starts, ends = (
        (tile_base + side).searchsorted(tile_base + step) for step in (RIGHT, 3)
    )
    starts = np.select(
        [side == LEFT, side == BOTH], [right_starts, np.arange(len(tile)) + 1], ends
    )
    counts = ends - starts
    batch_starts = np.flatnonzero(run_start_mask(np.cumsum(counts) // _PAIR_BATCH_SIZE))
    for rows in np.split(np.arange(len(tile)), batch_starts[1:]):
        yield np.stack(
            [np.repeat(rows, counts[rows]), concat_ranges(starts[rows], counts[rows])]
        )
