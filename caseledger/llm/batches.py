"""Handing texts to tasks, and walking through Arrow batches in pieces of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Working arrays are several times their text; at this size they still fit a processor's cache.
SLICE_BYTES = 1 << 19


def sanitize_text(column: str = "text") -> Column:
    """A text as every operator reads it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the ``len(texts) + 1`` bounds in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between neighbouring bounds."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Cover texts with slices of bounded size. A longer text is a slice of its own, uncut."""
    _, bounds = to_utf8_buffer(texts)
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", **limits: int
) -> Iterator[pa.RecordBatch]:
    """The batches' rows in :func:`slices` of one text column."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_text_slices(batch[column], **limits))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of a sorted integer column with a stream of its rows, however many they are."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield int(keys[start]), batch[start:stop]

    for key, group in groupby(runs(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the columns."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of stretches laid end to end, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)
