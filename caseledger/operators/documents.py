"""Transform keyed documents, route them to collections and upsert them.

A document message has ``seq``, ``topic``, a ``key`` struct and a ``value`` struct, null for a
tombstone. A collection has ``doc_id`` and the document's fields. A document change has ``seq``,
``doc_id``, ``op``, ``doc`` and ``removed``, the names of the fields it unset.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collate,
    concat_ws,
    lit,
    max_by,
    nullif,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from caseledger.functions.evaluation import evaluate_once
from caseledger.functions.json_text import parse_object
from caseledger.functions.nested import field_paths, reshape
from caseledger.operators.changes import apply_changes, to_row_images
from caseledger.operators.skew import semi_join, salted_lookup
from caseledger.schemas import DOCUMENT_MESSAGE

DOCUMENT_KEY = ("doc_id",)
WHOLE_DOCUMENT_OPS = ("insert", "replace")

# Collations available for filtering change streams.
BINARY_COLLATION = "UTF8_BINARY"
CASE_ACCENT_INSENSITIVE_COLLATION = "UNICODE_CI_AI"


def decode_documents(
    messages: DataFrame, schema: StructType = DOCUMENT_MESSAGE
) -> DataFrame:
    """Decode JSON broker messages into document messages, keeping their ``partition_no``.

    Messages with the same key share a partition, so the offset serves as ``seq``. A value that is
    not a JSON object is kept in ``unreadable``, so that it is not mistaken for a tombstone.
    """

    def parse_column(name: str) -> Column:
        return evaluate_once(parse_object(col(name), schema[name].dataType)["body"])

    decoded = messages.withColumn("key", parse_column("key")).withColumn(
        "document", parse_column("value")
    )
    return decoded.select(
        col("offset_no").alias("seq"),
        "topic",
        "partition_no",
        "key",
        col("document").alias("value"),
        when(col("document").isNull(), col("value")).alias("unreadable"),
    )


def message_dedup_keys(schema: StructType) -> list[str]:
    """Return the columns that uniquely identify a message across redeliveries."""
    return [name for name in ("topic", "partition_no", "seq") if name in schema.names]


def is_unreadable(messages: DataFrame) -> Column:
    """Return whether :func:`decode_documents` failed to parse a message. False for typed feeds."""
    return (
        col("unreadable").isNotNull()
        if "unreadable" in messages.columns
        else lit(False)
    )


def include_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter messages to the listed topics. Names must match exactly."""
    return messages.filter(col("topic").isin(*topics))


def project_fields(
    rows: DataFrame,
    column: str,
    allow: Sequence[str] | None = None,
    block: Sequence[str] = (),
    into: str | None = None,
) -> DataFrame:
    """Keep only the ``allow`` paths of a struct column, if given, and drop the ``block`` paths.

    Paths are relative to the column. Paths that do not exist are ignored.
    """
    data_type = rows.schema[column].dataType
    allowed_prefixes = [
        f"{path}." for path in field_paths(data_type) if allow is None or path in allow
    ]

    def get_projected_name(path: str, name: str) -> str | None:
        prefix = f"{path}."
        is_allowed = any(
            prefix.startswith(p) or p.startswith(prefix) for p in allowed_prefixes
        )
        return name if is_allowed and path not in block else None

    return rows.withColumn(
        into or column, reshape(col(column), data_type, get_projected_name)
    )


def rename_fields(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename nested fields. ``mapping`` maps paths such as ``value.props.k`` to new names."""
    columns = {path.partition(".")[0] for path in mapping}
    return rows.withColumns(
        {
            field.name: reshape(
                col(field.name), field.dataType, mapping.get, f"{field.name}."
            )
            for field in rows.schema
            if field.name in columns
        }
    )


def rename_fields_by_pattern(
    rows: DataFrame, columns: Sequence[str], rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Recursively rename struct fields by applying (pattern, replacement) regex rules in order."""

    def apply_rules(_: str, name: str) -> str:
        for pattern, replacement in rules:
            name = re.sub(pattern, replacement, name)
        return name

    return rows.withColumns(
        {
            name: reshape(col(name), rows.schema[name].dataType, apply_rules)
            for name in columns
        }
    )


@dataclass(frozen=True)
class DocumentTransform:
    """Rules for projecting and then renaming value fields before a document is stored.

    Paths are relative to the value. Keys have their own allowlist and blocklist, which are applied
    before the document id is derived.
    """

    allow: Sequence[str] | None = None
    block: Sequence[str] = ()
    renames: Mapping[str, str] | None = None
    rename_patterns: Sequence[tuple[str, str]] = ()
    key_allow: Sequence[str] | None = None
    key_block: Sequence[str] = ()

    def trim_keys(self, messages: DataFrame) -> DataFrame:
        """Apply the key allowlist and blocklist to each message's ``key``."""
        if self.key_allow is None and not self.key_block:
            return messages
        return project_fields(messages, "key", self.key_allow, self.key_block)

    def apply(self, messages: DataFrame) -> DataFrame:
        """Apply the projection and renames to each message's ``value``."""
        if self.allow is not None or self.block:
            messages = project_fields(messages, "value", self.allow, self.block)
        if self.renames:
            mapping = {f"value.{path}": name for path, name in self.renames.items()}
            messages = rename_fields(messages, mapping)
        if self.rename_patterns:
            messages = rename_fields_by_pattern(
                messages, ["value"], self.rename_patterns
            )
        return messages


class IdStrategy(Enum):
    """Strategy for deriving a document id from a message."""

    GENERATED = "generated"
    FROM_KEY = "key"
    FROM_VALUE = "value"
    WHOLE_KEY = "whole-key"

    def document_id(self, messages: DataFrame) -> Column:
        """Return a message's id. Generated ids hash its position, so retries are idempotent."""
        if self is IdStrategy.GENERATED:
            return sha2(concat_ws("@", *message_dedup_keys(messages.schema)), 256)
        if self is IdStrategy.WHOLE_KEY:
            return nullif(to_json("key"), lit("{}"))
        return col("key.id" if self is IdStrategy.FROM_KEY else "value._id")


@dataclass(frozen=True)
class Route:
    """The target collection and id strategy for a topic's messages."""

    collection: str
    ids: IdStrategy = IdStrategy.GENERATED


def with_document_id(messages: DataFrame, id_strategy: IdStrategy) -> DataFrame:
    """Add ``doc_id``, which is null if the message has no id."""
    return messages.withColumn("doc_id", id_strategy.document_id(messages))


def route_documents(
    messages: DataFrame, default: Route, overrides: Mapping[str, Route]
) -> DataFrame:
    """Add ``collection`` and ``doc_id`` using the route for each message's topic."""
    collection = lit(default.collection)
    doc_id = default.ids.document_id(messages)
    for topic, route in overrides.items():
        matches_topic = col("topic") == topic
        collection = when(matches_topic, route.collection).otherwise(collection)
        doc_id = when(matches_topic, route.ids.document_id(messages)).otherwise(doc_id)
    return messages.withColumns({"collection": collection, "doc_id": doc_id})


def to_document_changes(
    messages: DataFrame, id_strategy: IdStrategy, delete_on_null: bool
) -> DataFrame:
    """Convert messages to a change log keyed by ``doc_id``, dropping those without an id.

    A tombstone is a delete if ``delete_on_null`` is set, and is skipped otherwise.
    """
    required_cols = ["doc_id"] if delete_on_null else ["doc_id", "value"]
    value = col("value")
    return (
        with_document_id(messages, id_strategy)
        .dropna(subset=required_cols)
        .select(
            "doc_id",
            "seq",
            when(value.isNull(), "d").otherwise("u").alias("op"),
            value.dropFields("_id").alias("after"),
        )
    )


def upsert_documents(
    collection: DataFrame,
    messages: DataFrame,
    id_strategy: IdStrategy = IdStrategy.FROM_VALUE,
    delete_on_null: bool = False,
) -> DataFrame:
    """Upsert the latest message for each id into the collection, replacing the whole document."""
    return apply_changes(
        to_document_changes(messages, id_strategy, delete_on_null),
        DOCUMENT_KEY,
        collection,
    )


def apply_document_changes(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change stream with partial updates, which hold only the fields they set or unset.

    No replay is needed. A document exists unless its last insert, replace or delete is a delete,
    and each field is resolved by last-write-wins. An update to a missing document is always
    overwritten by the insert that recreates the document.
    """
    op, doc = col("op"), col("doc")
    base_inserts = to_row_images(collection, DOCUMENT_KEY, "doc").withColumn(
        "op", lit("insert")
    )
    events = changes.unionByName(base_inserts, allowMissingColumns=True)
    # Stored documents have no seq; inside a struct, null sorts first rather than being skipped.
    sort_key = struct("seq")
    is_full_write = op.isin(*WHOLE_DOCUMENT_OPS)

    def get_latest_value(field: str) -> Column:
        is_unset = (op == "update") & array_contains("removed", field)
        writes_field = (
            is_full_write | is_unset | ((op == "update") & doc[field].isNotNull())
        )
        value = when(is_unset, None).otherwise(doc[field])
        return max_by(value, when(writes_field, sort_key)).alias(field)

    exists = max_by(is_full_write, when(is_full_write | (op == "delete"), sort_key))
    fields = changes.schema["doc"].dataType.names
    merged = events.groupBy("doc_id").agg(
        exists.alias("_exists"), *map(get_latest_value, fields)
    )
    return merged.filter("_exists").drop("_exists")


def filter_changes(
    changes: DataFrame,
    ops: Sequence[str] | None,
    matches: Mapping[str, str],
    collation: str = BINARY_COLLATION,
) -> DataFrame:
    """Filter changes by ``ops``, if given, and by string field values.

    ``matches`` maps field paths to the strings they must equal under the collation. The collation
    only affects the comparison; values are returned unchanged.
    """
    filtered = changes if ops is None else changes.filter(col("op").isin(*ops))
    for path, expected in matches.items():
        filtered = filtered.filter(collate(path, collation) == expected)
    return filtered


def lookup_documents(changes: DataFrame, collection: DataFrame) -> DataFrame:
    """Add ``full_document``: the stored document for updates, ``doc`` for inserts and replaces."""
    op = col("op")
    updated_ids = changes.filter(op == "update").select(*DOCUMENT_KEY)
    stored_docs = to_row_images(
        semi_join(collection, updated_ids), DOCUMENT_KEY, "stored"
    )
    joined = salted_lookup(
        changes, stored_docs, DOCUMENT_KEY, spread_by="seq", how="left"
    )
    full_doc = when(op == "update", col("stored")).when(
        op.isin(*WHOLE_DOCUMENT_OPS), col("doc")
    )
    return joined.select(*changes.columns, full_doc.alias("full_document"))
