"""An inverted index from trigrams to documents, partitioned by document.

Each row of the index is a *segment*: a few hundred documents and the posting lists of all their
trigrams. Posting lists are therefore intersected locally, their size is bounded even for common
trigrams, and neither building nor searching the index requires a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import ArrayType, StructType

from caseledger.llm.batches import (
    to_binary_array,
    run_start_mask,
    slice_batches,
    to_utf8_buffer,
    sanitize_text,
)
from caseledger.llm.trigram_queries import AllOf, AnyOf, Query
from caseledger.llm.words import lower_ascii

# A posting is 32 bits: the trigram in the high 24, the segment-local document index in the low 8.
_DOCUMENTS_PER_SEGMENT = 256


def build_index(documents: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Index the full ``text`` of each document, storing the ``carry`` columns alongside it.

    The segments (``documents``, ``postings``) can be written as Parquet and searched again
    whenever the rules change. Null and empty texts have no trigrams.
    """
    selected_df = select_indexed_columns(documents, carry)
    schema = (
        StructType()
        .add("documents", ArrayType(selected_df.schema))
        .add("postings", "binary")
    )
    return selected_df.mapInArrow(index_segments, schema)


def select_indexed_columns(documents: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Select the columns stored in a segment: ``carry`` and the sanitized ``text``."""
    return documents.select(
        *carry, when(col("text").isNotNull(), sanitize_text()).alias("text")
    )


class Postings:
    """The posting lists of one segment."""

    def __init__(self, buffer: bytes, document_count: int):
        self._postings = np.frombuffer(buffer, "<u4")
        self._everyone = frozenset(range(document_count))

    def candidates(self, query: Query) -> frozenset[int]:
        """Return the segment-local indices of the documents that match the query."""
        if isinstance(query, AnyOf):
            return reduce(
                frozenset.union, map(self.candidates, query.parts), frozenset()
            )
        if not isinstance(query, AllOf):
            return self._documents_with(query)
        matches = self._everyone
        for subquery in query.parts:
            if not (matches := matches & self.candidates(subquery)):
                break
        return matches

    def _documents_with(self, trigram: int) -> frozenset[int]:
        start = self._postings.searchsorted(np.uint32(trigram << 8))
        end = self._postings.searchsorted(np.uint32(trigram << 8 | 0xFF), "right")
        return frozenset((self._postings[start:end] & 0xFF).tolist())


def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build segments from one partition of :func:`select_indexed_columns` output."""
    for batch in slice_batches(batches, max_rows=_DOCUMENTS_PER_SEGMENT):
        postings = build_postings(batch["text"].fill_null(""))
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays(
                    [0, len(batch)], batch.to_struct_array()
                ),
                "postings": to_binary_array(postings, [0, len(postings)]),
            }
        )


def build_postings(texts: pa.Array) -> np.ndarray:
    """Return the sorted, deduplicated postings for one segment's texts."""
    data, offsets = to_utf8_buffer(texts)
    lowered = lower_ascii(data).astype("<u4")
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint8), np.diff(offsets)
    )
    postings = (
        lowered[:-2] << 24 | lowered[1:-1] << 16 | lowered[2:] << 8 | doc_indices[2:]
    )
    postings = np.sort(postings[doc_indices[:-2] == doc_indices[2:]])
    return np.compress(run_start_mask(postings), postings)
