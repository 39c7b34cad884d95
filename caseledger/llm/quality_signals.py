"""Document-level text counts used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from caseledger.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    iter_text_slices,
    to_utf8_buffer,
    sanitize_text,
)
from caseledger.llm.words import (
    GOLDEN_GAMMA,
    Words,
    is_between,
    is_space,
    split_words,
    window_hashes,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_doubled_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 8


def text_counts(column: str = "text") -> Column:
    """Return a struct of :data:`COUNT_COLUMNS` for each text; all are zero if it is null or empty.

    - ``n_words``: words; ``word_chars``: code points in those words.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word 8-gram that occurs more than once.
    - ``n_letters``: ASCII letters and all non-ASCII code points; ``n_capitals``: A to Z.
    - ``n_doubled_words``: words equal to the preceding word.
    """
    counts_udf = arrow_udf(
        count_texts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
    return counts_udf.asNondeterministic()(sanitize_text(column))


def count_texts(texts: pa.Array) -> pa.Array:
    """Compute the :func:`text_counts` structs for an array of non-null texts."""
    return pa.concat_arrays(
        [_compute_text_counts(texts[rows]) for rows in iter_text_slices(texts)]
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    data, offsets = to_utf8_buffer(texts)
    words = split_words(data, offsets)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.array(
            [np.count_nonzero(part) for part in np.split(mask, offsets[1:-1])]
        )

    is_uppercase = is_between(data, "A", "Z")
    is_continuation = (data & 0xC0) == 0x80
    line_counts = np.array(
        [_line_counts(text) for text in texts.cast(pa.binary()).to_pylist()]
    )
    text_indices = parent_indices(words.counts)
    doubled_text_indices = text_indices[~run_start_mask(words.hashes, text_indices)]
    counts = {
        "n_words": words.counts,
        "word_chars": count_per_text(~(is_space(data) | is_continuation)),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": line_counts[:, 0] - line_counts[:, 1],
        "n_repeat_words": np.bincount(
            text_indices[_repeated_word_mask(words)], minlength=len(texts)
        ),
        "n_lines": line_counts[:, 0],
        "n_letters": count_per_text(
            is_uppercase | is_between(data, "a", "z") | (data >= 0xC0)
        ),
        "n_capitals": count_per_text(is_uppercase),
        "n_doubled_words": np.bincount(doubled_text_indices, minlength=len(texts)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(set(lines))


def _repeated_word_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    ngram_counts = np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    salts = parent_indices(ngram_counts).view(np.uint64) * GOLDEN_GAMMA
    hashes = window_hashes(words, _REPEAT_WINDOW, ngram_counts) + salts
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(~run_start_mask(hashes[order]))
    ngram_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], ngram_counts)[
        order[np.append(duplicates, duplicates - 1)]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[ngram_starts + offset] = True
    return is_repeated
