"""Regex-based credential detection, using a trigram index to skip most documents."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from caseledger.llm.trigram_index import (
    Postings,
    index_segments,
    select_indexed_columns,
)
from caseledger.llm.trigram_queries import Query, build_trigram_query

REDACTION_MARKER = "[SECRET]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


class _Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches are leftmost and non-overlapping, and use ``re.ASCII``.

    A match whose ``group`` has fewer than ``min_length`` characters is dropped, but still consumes
    the matched text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    def compiled(self) -> re.Pattern:
        """Compile the pattern with ASCII-only character classes and case folding."""
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Well-known credential formats, identified by a fixed prefix or delimiter.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(\s+[A-Za-z0-9+/=]{16,})*",
    ),
    Rule("github_token", r"\b(gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{40,})"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[\w-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Search an index from :func:`~caseledger.llm.trigram_index.build_index` for secrets.

    Each regex runs only on texts that match its trigram query; a rule with no required trigrams
    scans every text. All indexed rows are returned, including duplicates and rows with nulls,
    with two added columns that replace any existing columns of the same name:

    - ``spans``: structs of ``kind``, ``start`` and exclusive ``end`` in code points, sorted by
      start, then rule order. Spans of different kinds may overlap. Empty for null or empty text.
    - ``redacted``: the text with each group of overlapping spans replaced by
      :data:`REDACTION_MARKER`, or null if no secrets were found.
    """
    search, output_schema = _build_searcher(
        index.schema["documents"].dataType.elementType, rules
    )
    return index.select("documents", "postings").mapInArrow(search, output_schema)


def scan_documents(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like :func:`find_secrets`, but search segments as they are built and discard the index."""
    input_df = select_indexed_columns(documents, carry)
    search, output_schema = _build_searcher(input_df.schema, rules)
    return input_df.mapInArrow(
        lambda batches: search(index_segments(batches)), output_schema
    )


def _build_searcher(
    input_schema: StructType, rules: Sequence[Rule]
) -> tuple[Callable, StructType]:
    """Return a search function for segments of ``input_schema`` rows, and its output schema."""
    searches = [(rule, build_trigram_query(rule.compiled())) for rule in rules]
    passthrough_schema = StructType(
        [
            field
            for field in input_schema
            if field.name.lower() not in _FINDINGS_SCHEMA.names
        ]
    )
    output_schema = StructType(
        [*passthrough_schema, *from_arrow_schema(_FINDINGS_SCHEMA)]
    )
    return partial(_search_segments, searches, passthrough_schema.names), output_schema


def _search_segments(
    searches: list[tuple[Rule, Query]],
    columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, postings in zip(*batch.columns):
            rows = pa.RecordBatch.from_struct_array(segment.values).select(columns)
            texts = rows["text"].fill_null("").to_pylist()
            spans_by_doc = _find_verified_spans(
                searches, Postings(postings.as_py(), len(texts)), texts
            )
            redacted = [
                _redact(text, spans) if spans else None
                for text, spans in zip(texts, spans_by_doc)
            ]
            for field, values in zip(_FINDINGS_SCHEMA, (spans_by_doc, redacted)):
                rows = rows.append_column(field, pa.array(values, field.type))
            yield rows


def _find_verified_spans(
    searches: list[tuple[Rule, Query]], postings: Postings, texts: list[str]
) -> list[list[_Span]]:
    spans_by_doc = [[] for _ in texts]
    for rule, query in searches:
        pattern = rule.compiled()
        for doc_idx in postings.candidates(query):
            spans_by_doc[doc_idx] += [
                _Span(rule.kind, *match.span())
                for match in pattern.finditer(texts[doc_idx])
                if len(match[rule.group] or "") >= rule.min_length
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_doc]


def _redact(text: str, spans: list[_Span]) -> str:
    clean_parts, redacted_end = [], 0
    for span in spans:
        if span.start >= redacted_end:
            clean_parts.append(text[redacted_end : span.start])
        redacted_end = max(redacted_end, span.end)
    return REDACTION_MARKER.join([*clean_parts, text[redacted_end:]])
