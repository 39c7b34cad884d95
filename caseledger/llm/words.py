"""Vectorized tokenization and 64-bit hashing of words and word n-grams.

Words are delimited by the ASCII whitespace characters U+0009 to U+000D and U+0020.
"""

from typing import NamedTuple

import numpy as np

from caseledger.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts: word hashes and start byte offsets in order, and the word count per text."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A to Z, leaving all other bytes unchanged."""
    return data + is_between(data, "A", "Z").view(np.uint8) * np.uint8(32)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the texts delimited by ``offsets`` in ``data`` into hashed words."""
    space_mask = is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] | space_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
    lengths = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(_hash_spans(data, starts, lengths), starts, counts)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks; most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        u64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    chunk_hashes = mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.view(np.uint64))


def window_hashes(words: Words, width: int, window_counts: np.ndarray) -> np.ndarray:
    """Hash each text's first ``window_counts`` sliding windows of ``width`` words.

    A window that extends past the end of its text is truncated.
    """
    text_offsets = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(text_offsets[-1], np.uint64)
    padded_hashes[
        np.arange(len(words.hashes)) + width * parent_indices(words.counts)
    ] = words.hashes
    rolling_hashes = padded_hashes.copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes[:-shift] += padded_hashes[shift:]
    return mix64(rolling_hashes[concat_ranges(text_offsets[:-1], window_counts)])
