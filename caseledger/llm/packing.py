"""Bin-pack documents into training sequences, splitting only those longer than a sequence."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from caseledger.llm.batches import (
    to_binary_array,
    parent_indices,
    concat_ranges,
    slice_batches,
    sanitize_text,
)
from caseledger.llm.token_ids import SLICE_LIMITS, Encoder
from caseledger.workspace import materialize

_PIECES = (
    "doc_id long, piece int, start long, length long, token_ids binary, "
    "sequence_id long, offset long"
)
_SEQUENCE_BITS = 36
_TIGHT_FILL = 0.99


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    pool_size: int = 4096,
    shuffle: bool = True,
) -> DataFrame:
    """Tokenize each document's ``text`` and pack it into sequences of at most ``capacity`` tokens.

    Only longer documents are split, into full sequences and a remainder. Documents are
    hash-partitioned into pools of about ``pool_size``, each a representative sample of lengths,
    and every pool is packed by :func:`match_and_fit`. With ``shuffle=False``, pools are contiguous
    runs of the input. This avoids shuffling text and preserves the proportions of a premixed input.

    Each pool leaves about one sequence under 99% full. A second pass repacks these across pools,
    again about ``pool_size`` pieces at a time.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (within its document),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` (within its sequence, without gaps). A null or empty text encodes to just the end
    token. Every row is packed, including those with null or duplicate ids. Pieces of equal length
    are placed in pool order. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or pool_size < 1:
        raise ValueError("capacity and pool_size must be positive")
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    if shuffle:
        partitioned = texts.repartitionById(
            documents.count() // pool_size + 1, F.hash("doc_id", "text")
        )
        texts = partitioned.sortWithinPartitions("doc_id", "text")
    pack = partial(_pack_partition, encoder, capacity, 2 * pool_size)
    packed = materialize(texts.mapInArrow(pack, f"{_PIECES}, tight boolean"), "pieces")
    well_filled, underfilled = (
        packed.filter(condition).drop("tight") for condition in ("tight", "NOT tight")
    )
    if not (underfilled_count := underfilled.count()):
        return well_filled
    pools = underfilled.repartitionById(
        underfilled_count // pool_size + 1, F.hash("sequence_id")
    )
    return well_filled.union(pools.mapInArrow(partial(_repack, capacity), _PIECES))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence with ``token_ids``, ``doc_ids``, ``lengths``."""
    piece = struct("offset", "doc_id", "length", "token_ids")
    by_sequence = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    return by_sequence.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def match_and_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin-pack items with lengths from 1 to ``capacity`` and return their bins and offsets.

    A bin holds at most two items above a third of the capacity, so these are paired first: the
    longest remaining item opens a bin and is paired with the longest one that still fits. The
    smaller items are then placed by best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bin_loads = []

    def assign_to_bin(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]
        return bin_id

    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    large_items = [item for item in longest_first if 3 * lengths[item] > capacity]
    unmatched = _SizeIndex()
    bins_by_free_space = _SizeIndex()
    for item in reversed(large_items):
        unmatched.add(lengths[item], item)
    while (item := unmatched.take_at_most(capacity)) is not None:
        bin_id = assign_to_bin(item, None)
        if (
            paired_item := unmatched.take_at_most(capacity - bin_loads[bin_id])
        ) is not None:
            assign_to_bin(paired_item, bin_id)
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    for item in longest_first[len(large_items) :]:
        bin_id = assign_to_bin(item, bins_by_free_space.take_at_least(lengths[item]))
        bins_by_free_space.add(capacity - bin_loads[bin_id], bin_id)
    return bins, offsets


class _SizeIndex:
    """Values indexed by size, with a bitmask of the sizes in use for fast nearest-size lookup."""

    def __init__(self):
        self._values = defaultdict(list)
        self._in_use = 0

    def add(self, size: int, value: int) -> None:
        self._values[size].append(value)
        self._in_use |= 1 << size

    def take_at_most(self, size: int) -> int | None:
        size_mask = self._in_use & ((2 << size) - 1)
        return self._take(size_mask.bit_length() - 1) if size_mask else None

    def take_at_least(self, size: int) -> int | None:
        size_mask = self._in_use >> size
        return (
            self._take(size + (size_mask & -size_mask).bit_length() - 1)
            if size_mask
            else None
        )

    def _take(self, size: int) -> int:
        if len(self._values[size]) == 1:
            self._in_use ^= 1 << size
        return self._values[size].pop()


def _pack_partition(
    encoder: Encoder, capacity: int, max_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for pieces in _iter_packing_pools(encoder, capacity, max_held, batches):
        lengths = pieces["length"].to_numpy()
        bins, offsets = match_and_fit(lengths.tolist(), capacity)
        bins = np.array(bins, np.int64)
        is_well_filled = np.bincount(bins, lengths) >= _TIGHT_FILL * capacity
        placed = _with_placement(pieces, next_id + bins, offsets)
        yield from placed.append_column(
            "tight", pa.array(is_well_filled[bins])
        ).to_batches()
        next_id += len(is_well_filled)


def _repack(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack a partition's sequences if that reduces their number, reusing the lowest ids."""
    if not (buffered := list(batches)):
        return
    pieces = pa.Table.from_batches(buffered)
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    ids = np.unique(pieces["sequence_id"].to_numpy())
    bins, offsets = match_and_fit(pieces["length"].to_pylist(), capacity)
    if len(set(bins)) < len(ids):
        pieces = _with_placement(
            pieces.drop_columns(["sequence_id", "offset"]), ids[bins], offsets
        )
    yield from pieces.to_batches()


def _with_placement(
    pieces: pa.Table, sequence_ids: np.ndarray, offsets: list[int]
) -> pa.Table:
    placed = pieces.append_column("sequence_id", pa.array(sequence_ids))
    return placed.append_column("offset", pa.array(offsets, pa.int64()))


def _iter_packing_pools(
    encoder: Encoder, capacity: int, max_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield pools of pieces to pack together. Pieces that fill a sequence need no buffering."""
    buffered = []
    for batch in slice_batches(batches, **SLICE_LIMITS):
        pieces = _split_into_pieces(
            batch["doc_id"], *encoder.encode(batch["text"]), capacity
        )
        is_full = pieces["length"].to_numpy() == capacity
        yield pieces.filter(is_full)
        buffered.append(pieces.filter(~is_full))
        if sum(map(len, buffered)) >= max_held:
            yield pa.concat_tables(buffered)
            buffered = []
    if buffered:
        yield pa.concat_tables(buffered)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.Table:
    piece_counts = -(-np.diff(doc_offsets) // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_offsets = np.append(
        doc_offsets[doc_indices] + capacity * piece_indices, len(ids)
    )
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": capacity * piece_indices,
            "length": np.diff(piece_offsets),
            "token_ids": to_binary_array(ids.astype("<u4"), piece_offsets),
        }
    )
