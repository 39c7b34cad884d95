"""Cached tokenization that produces exactly the same ids as the ``tokenizers`` library.

Words repeat heavily in a corpus, and BPE tokenizers never merge across the space before a word or
the punctuation after it. Texts are therefore split at those boundaries, so each distinct word is
tokenized only once.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caseledger.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_text_slices,
    to_utf8_buffer,
)
from caseledger.llm.words import is_between

# Larger slices have a higher share of repeated words, so they deduplicate better.
SLICE_LIMITS = {"max_bytes": 1 << 22, "max_rows": 1 << 14}

_WORDS_PER_CALL = 4096
_MAX_CHUNKS = 64
_PROBE_TEXT = (
    "It's  one of the 1 234 tests.\nNew York,\n\n\tcafé \xa0y! a.m., \n 's end. "
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer broadcast to executors. Its file only needs to be readable on the driver.

    ``end_id`` is appended to every text, and no other special token is added. Each worker process
    caches the ids of up to ``cached_words`` words, at about 30 bytes per word. If splitting a probe
    text into words changes its ids, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int = 0,
        cached_words: int = 690_000,
    ):
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._cached_words = cached_words
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        # Workers reuse broadcast values across tasks, so a cache stored in one is reused too.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            worker_state["cache"] = _WordCache(
                worker_state["definition"], self.dtype, self._cached_words
            )
        ids, offsets = worker_state["cache"].encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _WordCache:
    """A tokenizer wrapper that caches token ids by word.

    Each core has a worker with its own cache, which stays in memory while the worker is idle.
    Words and ids are stored in Arrow arrays because Python objects would use four times the memory.
    """

    def __init__(self, definition: str, dtype: np.dtype, capacity: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._capacity = capacity
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        probe = pa.array([_PROBE_TEXT])
        self._may_cut = self._encode_by_words(probe).equals(self._ask_library(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = (
            self._encode_by_words(texts) if self._may_cut else self._ask_library(texts)
        )
        # Arrow's memory pool would otherwise retain freed buffers, even while the worker is idle.
        pa.default_memory_pool().release_unused()
        return self._unpack(packed)

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        """Encode texts slice by slice, with a single cache lookup covering all slices."""
        slices = [_pretokenize(texts[rows]) for rows in iter_text_slices(texts)]
        words = pa.chunked_array(
            [slice_words for slice_words, _ in slices], pa.binary()
        )
        words = words.dictionary_encode().combine_chunks()
        ids_by_word = self._look_up(words.dictionary)
        packed, start = [], 0
        for slice_words, text_offsets in slices:
            ids, word_offsets = self._unpack(
                ids_by_word.take(words.indices.slice(start, len(slice_words)))
            )
            packed.append(to_binary_array(ids, word_offsets[text_offsets]))
            start += len(slice_words)
        return _joined(packed)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing any cache misses."""
        # This argument order makes Arrow hash the smaller input and only scan the cache.
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        new_ids = self._ask_library(new_words)
        self._remember(new_words, new_ids)
        return _joined([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        is_short = pc.less_equal(pc.binary_length(words), 64)
        entries = pa.table({"word": words, "ids": ids}).filter(is_short)[
            : self._capacity
        ]
        # Frequent words tend to appear early, so evict the most recently added entries first.
        self._known = pa.concat_tables(
            [self._known[: self._capacity - len(entries)], entries]
        )
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        packed = []
        for rows in iter_text_slices(texts, max_rows=_WORDS_PER_CALL):
            decoded = (
                texts[rows].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), self._dtype)
            packed.append(
                to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))
            )
        return _joined(packed)

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffer(packed)
        return data.view(self._dtype), offsets // self._dtype.itemsize


def _joined(chunks: list[pa.Array]) -> pa.Array:
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offsets into it."""
    data, text_offsets = to_utf8_buffer(texts)
    split_offsets = _find_split_offsets(data, text_offsets)
    return to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Locate text boundaries, the last space before each word, and punctuation after a letter."""
    before, after = data[:-1], data[1:]
    # In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
    maybe_space = (
        (after <= ord(" ")) | (after == 0xC2) | is_between(after, "\xe1", "\xe3")
    )
    is_punctuation = is_between(after, "!", "&") | is_between(after, "(", "/")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = ((before == ord(" ")) | (before == ord("\n"))) & ~maybe_space
    is_split[1:-1] |= is_between(before | np.uint8(32), "a", "z") & is_punctuation
    # Do not treat a text's trailing space as a prefix of the next text's first word.
    is_split[text_offsets - 1] = False
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
