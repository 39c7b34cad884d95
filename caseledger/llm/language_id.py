"""Language identification with a byte-level recurrent network run over the full text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from caseledger.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    slice_batches,
    to_utf8_buffer,
    sanitize_text,
)
from caseledger.llm.byte_gru import PADDING, ByteGru, fit
from caseledger.llm.words import lower_ascii
from caseledger.operators import skew

UNDETERMINED = "und"

_TRAINING_WINDOW, _TRAINING_BATCH = 64, 64
_WINDOW, _WINDOWS_AT_ONCE = 128, 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: list[str]
    network: ByteGru

    def label_bytes(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the most likely language for each byte of the concatenated texts."""
        labels = [
            probabilities.argmax(axis=0).T[valid_mask.T]
            for _, probabilities, valid_mask in self._read(*to_utf8_buffer(texts))
        ]
        return np.concatenate([np.empty(0, np.intp), *labels])

    def pooled_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, mean-pooled over all its bytes."""
        data, offsets = to_utf8_buffer(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for text_idx, probabilities, valid_mask in self._read(data, offsets):
            probabilities *= valid_mask
            np.add.at(sums, text_idx, probabilities.sum(axis=1).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run inference on batched windows, so one long text is as fast as many short ones."""
        window_counts = -(-np.diff(offsets) // _WINDOW)
        text_idx = parent_indices(window_counts)
        starts = offsets[text_idx] + _WINDOW * concat_ranges(0, window_counts)
        lowercased = lower_ascii(data)
        for batch_start in range(0, len(text_idx), _WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + _WINDOWS_AT_ONCE)
            windows = _build_padded_windows(
                lowercased, starts[batch], offsets[text_idx[batch] + 1], _WINDOW
            )
            yield text_idx[batch], self.network.probabilities(
                windows
            ), windows != PADDING


def train_language_model(
    documents: DataFrame,
    max_examples: int = 8000,
    excerpt_chars: int = 1024,
    width: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``; ``doc_id`` only seeds the sampling.

    The network is fitted on a bounded sample: at most ``max_examples`` excerpts of up to
    ``excerpt_chars`` characters, taken at random offsets and balanced across languages. Rows with
    a null language or no letters are ignored. If no rows remain, the model's only class is
    ``und``.
    """
    labelled = documents.select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).filter(col("lang").isNotNull() & _has_letter(col("text")))
    lang_counts = documents.groupBy(col("lang").cast("string").alias("lang")).count()
    # Stratify the sample: each language has about one row per unit of priority, whatever its size.
    priority = pmod("draw", lit(1 << 40)) / (1 << 40) * col("count")
    start = pmod(
        xxhash64("draw"), greatest(F.length("text") - excerpt_chars, lit(0)) + 1
    )
    excerpt = substring("text", (start + 1).cast("int"), excerpt_chars)
    sample = (
        skew.adaptive_lookup(labelled, lang_counts, ["lang"], "draw")
        .filter(priority < max_examples / max(lang_counts.count(), 1) + 1)
        .select(priority.alias("priority"), "lang", excerpt.alias("text"))
        .orderBy("priority", "lang", "text")
        .limit(max_examples)
        .collect()
    )
    return _fit_excerpts([(row.lang, row.text) for row in sample], width, steps, seed)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict each document's language using only its full ``text``.

    Returns ``passthrough_cols`` with ``lang_pred``, its pooled probability as ``score``, and all
    ``probabilities`` in the order of ``model.languages``. A text that is null or has no letters is
    ``und`` with score 0. Ties go to the language that sorts first. Rows are scored independently:
    duplicates are preserved, empty input gives empty output, and other columns are dropped.
    """
    inputs = documents.select(
        struct(*passthrough_cols).alias("carried"), sanitize_text().alias("text")
    )
    inputs = inputs.withColumn("has_letter", _has_letter(col("text")))
    schema = (
        inputs.drop("text")
        .withColumn("probabilities", lit(None).cast("array<double>"))
        .schema
    )
    predictions = inputs.mapInArrow(partial(_predict_language_batches, model), schema)
    max_probability = array_max("probabilities")
    lang_position = array_position("probabilities", max_probability).cast("int")
    language = element_at(lit(model.languages), lang_position)
    language = when(col("has_letter"), language).otherwise(UNDETERMINED)
    score = when(language == UNDETERMINED, 0.0).otherwise(max_probability)
    return predictions.select(
        "carried.*", language.alias("lang_pred"), score.alias("score"), "probabilities"
    )


def detect_language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each ``text`` into contiguous byte spans with the same predicted language.

    Returns ``doc_id``, ``start_byte``, exclusive ``end_byte`` and ``lang``. A null or empty text
    has no spans; other behaviour matches :func:`identify_languages`.
    """
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_predict_span_batches, model),
        "doc_id long, start_byte long, end_byte long, lang string",
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))


def _fit_excerpts(
    examples: list[tuple[str, str]], width: int, steps: int, seed: int
) -> LanguageModel:
    rng = np.random.default_rng(seed)
    if not examples:
        return LanguageModel([UNDETERMINED], ByteGru.random(width, 1, rng))
    example_langs, texts = zip(*sorted(set(examples)))
    languages = sorted(set(example_langs))
    lang_counts = np.array(
        [example_langs.count(language) for language in languages], np.int64
    )
    data, offsets = to_utf8_buffer(pa.array(texts))
    data, lang_offsets = lower_ascii(data), lengths_to_offsets(lang_counts)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(languages), size=_TRAINING_BATCH)
        example_idx = lang_offsets[labels] + rng.integers(lang_counts[labels])
        starts = offsets[example_idx]
        ends = offsets[example_idx + 1]
        starts = starts + rng.integers(
            np.maximum(ends - starts - _TRAINING_WINDOW, 0) + 1
        )
        return _build_padded_windows(data, starts, ends, _TRAINING_WINDOW), labels

    network = fit(ByteGru.random(width, len(languages), rng), sample_batch, steps)
    return LanguageModel(languages, network)


def _predict_language_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, max_bytes=1 << 21):
        probabilities = model.pooled_probabilities(batch["text"])
        offsets = np.arange(len(batch) + 1) * len(model.languages)
        probability_lists = pa.ListArray.from_arrays(offsets, probabilities.ravel())
        yield batch.drop_columns("text").append_column(
            "probabilities", probability_lists
        )


def _predict_span_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        _, offsets = to_utf8_buffer(batch["text"])
        labels = model.label_bytes(batch["text"])
        text_idx = parent_indices(np.diff(offsets))
        starts = np.flatnonzero(run_start_mask(labels, text_idx))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[starts]),
                "start_byte": starts - offsets[text_idx[starts]],
                "end_byte": np.append(starts, len(labels))[1:]
                - offsets[text_idx[starts]],
                "lang": pa.array(model.languages).take(labels[starts]),
            }
        )
