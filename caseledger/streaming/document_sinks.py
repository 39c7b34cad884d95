"""Streaming sinks that upsert into document collections."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseledger import schemas
from caseledger.operators.change_messages import decode_changes
from caseledger.operators.changes import changes_to_states, snapshot_to_states
from caseledger.operators.documents import (
    DOCUMENT_KEY,
    IdStrategy,
    Route,
    DocumentTransform,
    to_document_changes,
    include_topics,
    is_unreadable,
    message_dedup_keys,
    route_documents,
)
from caseledger.operators.messages import POSITION_COLUMNS
from caseledger.schemas import (
    LONG,
    MESSAGE,
    ROW_STATE,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import KeyedTable, create_empty_df
from caseledger.sources.topics import TopicSource
from caseledger.streaming.control import cached, write_batches


class DocumentStore:
    """A folder with one table per collection, plus a table of rejected messages.

    Documents are stored with ``transform`` applied; rejected messages are stored unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        transform: DocumentTransform | None = None,
        message: StructType = schemas.DOCUMENT_MESSAGE,
    ):
        self._spark, self._path = spark, path
        self.shape = transform or DocumentTransform()
        value_type = (
            self.shape.apply(create_empty_df(spark, message)).schema["value"].dataType
        )
        self._document = build_schema(doc_id=STRING, seq=LONG, value=value_type)
        dedup_keys = message_dedup_keys(message)
        self.rejected = KeyedTable(
            spark, f"{path}/rejected", message, dedup_keys, order=["seq"]
        )

    def merge(self, collection: str, messages: DataFrame, token: str) -> None:
        """Upsert the latest message for each ``doc_id``. A null value marks a delete."""
        self._table(collection).merge(self.shape.apply(messages), token)

    def documents(self, collection: str) -> DataFrame:
        """Return the latest ``value`` and ``seq`` for each ``doc_id``, excluding deletes."""
        return self._table(collection).read().filter(col("value").isNotNull())

    def _table(self, collection: str) -> KeyedTable:
        path = f"{self._path}/collections/{collection}"
        return KeyedTable(
            self._spark, path, self._document, DOCUMENT_KEY, order=["seq"]
        )


def sink_documents(
    messages: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    topics: Sequence[str],
    default_route: Route,
    overrides: Mapping[str, Route],
    delete_on_null: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each message's value into the collection that its topic is routed to.

    A message is rejected if it is unreadable or its route yields no document id. Tombstones are
    skipped unless ``delete_on_null`` is set; they can only identify a document on routes that
    derive the id from the message key.
    """
    collections = sorted(
        {route.collection for route in (default_route, *overrides.values())}
    )
    filtered = include_topics(messages, topics)
    unreadable = is_unreadable(messages)
    if not delete_on_null:
        filtered = filtered.filter(col("value").isNotNull() | unreadable)

    def write_batch(batch: DataFrame, token: str) -> None:
        is_valid = col("doc_id").isNotNull() & ~unreadable
        with cached(batch):
            for name in collections:
                store.merge(
                    name, batch.filter(is_valid & (col("collection") == name)), token
                )
            store.rejected.merge(batch.filter(~is_valid), token)

    routed = route_documents(store.shape.trim_keys(filtered), default_route, overrides)
    return write_batches(routed, write_batch, checkpoint, interval)


def live_collection(
    spark: SparkSession, path: str, document_schema: StructType = schemas.DOCUMENT
) -> KeyedTable:
    """Return a collection table that retains tombstones so late messages cannot undo deletes."""
    schema = build_schema(
        doc_id=STRING, **get_field_types(document_schema), **get_field_types(ROW_STATE)
    )
    return KeyedTable(spark, path, schema, DOCUMENT_KEY, order=["last_seq"])


def maintain_collection(
    messages: DataFrame,
    snapshot: DataFrame,
    collection: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize a :func:`live_collection` from ``snapshot`` and merge keyed messages into it.

    The document id comes from the message key because a tombstone has no value.
    """
    collection.initialize(snapshot_to_states(snapshot))
    changes = to_document_changes(messages, IdStrategy.FROM_KEY, delete_on_null=True)
    states = changes_to_states(changes, DOCUMENT_KEY)
    return write_batches(states, collection.merge, checkpoint, interval)


def mirror_collection(
    spark: SparkSession, path: str, image: StructType = schemas.FEED_ROW
) -> KeyedTable:
    """Return a collection table with one document per row of a CDC source table."""
    schema = build_schema(
        doc_id=STRING,
        **get_field_types(ROW_STATE),
        **get_field_types(image),
        **get_field_types(MESSAGE, POSITION_COLUMNS),
    )
    return KeyedTable(
        spark, path, schema, DOCUMENT_KEY, order=["last_seq", *POSITION_COLUMNS]
    )


def mirror_table(
    source: TopicSource,
    collection: KeyedTable,
    checkpoint: str,
    topic: str,
    image: StructType = schemas.FEED_ROW,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge JSON change messages from a table's CDC topic into a :func:`mirror_collection`."""
    decoded = decode_changes(source.subscribe(topic), image, sides=["after"])
    doc_id = col("row_id").cast("string")
    valid_changes = decoded.filter(col("status") == "ok").withColumn("doc_id", doc_id)
    states = changes_to_states(valid_changes, [*DOCUMENT_KEY, *POSITION_COLUMNS])
    return write_batches(states, collection.merge, checkpoint, interval)
