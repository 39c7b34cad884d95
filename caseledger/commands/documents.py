"""Commands that store keyed documents and publish their changes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import WATCHED_TABLE
from caseledger.operators import documents as operators
from caseledger.operators.changes import include_tables
from caseledger.operators.documents import Route, DocumentTransform
from caseledger.schemas import DOCUMENT_CHANGE, DOCUMENT_MESSAGE, ROW_CHANGE
from caseledger.sources.feeds import infer_feed_schema, read_feed_stream, read_feed
from caseledger.sources.topics import Broker, subscribe_all
from caseledger.streaming import capture, document_sinks, schemaless_sinks, site_views
from caseledger.streaming.schemaless_sinks import FieldProjection


def sink_documents(
    spark: SparkSession,
    topics: Sequence[str],
    default: Route,
    output: str,
    checkpoint: str,
    broker: Broker | None = None,
    messages: str | None = None,
    overrides: Sequence[tuple[str, Route]] = (),
    allow: Sequence[str] | None = None,
    block: Sequence[str] = (),
    renames: Sequence[tuple[str, str]] = (),
    rename_patterns: Sequence[tuple[str, str]] = (),
    key_allow: Sequence[str] | None = None,
    key_block: Sequence[str] = (),
    delete_on_null: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream keyed messages from a broker or folder into collections, with field transforms."""
    if (broker is None) == (messages is None):
        raise ValueError("give either a broker or a folder of messages")
    if broker is None:
        messages_df = read_feed_stream(
            spark, messages, infer_feed_schema(spark, messages, DOCUMENT_MESSAGE)
        )
    else:
        messages_df = operators.decode_documents(subscribe_all(broker, topics))
    transform = DocumentTransform(
        allow, block, dict(renames), rename_patterns, key_allow, key_block
    )
    store = document_sinks.DocumentStore(spark, output, transform, messages_df.schema)
    return document_sinks.sink_documents(
        messages_df,
        store,
        checkpoint,
        topics,
        default,
        dict(overrides),
        delete_on_null,
        interval,
    )


def store_json(
    spark: SparkSession,
    broker: Broker,
    topics: Sequence[str],
    output: str,
    checkpoint: str,
    key_allow: Sequence[str] | None = None,
    key_block: Sequence[str] = (),
    allow: Sequence[str] | None = None,
    block: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Stream schemaless JSON into one collection per topic, applying field allow/block lists."""
    collections = schemaless_sinks.JsonCollections(spark, output)
    projections = FieldProjection(key_allow, key_block), FieldProjection(allow, block)
    return schemaless_sinks.store_json_documents(
        subscribe_all(broker, topics), collections, checkpoint, *projections, interval
    )


def follow_sites(
    spark: SparkSession,
    messages: str,
    topics: Sequence[str],
    documents: str,
    changes: str,
    snapshot: str,
    output: str,
    checkpoint: str,
    table: str = WATCHED_TABLE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a view of sites with their location's latest rates from document and CDC feeds."""
    return site_views.maintain_site_view(
        operators.include_topics(
            read_feed_stream(spark, messages, DOCUMENT_MESSAGE), topics
        ),
        spark.read.parquet(documents),
        include_tables(read_feed_stream(spark, changes, ROW_CHANGE), [table]),
        spark.read.parquet(snapshot),
        site_views.SiteView(spark, output),
        checkpoint,
        interval,
    )


def follow_collection(
    spark: SparkSession,
    messages: str,
    topics: Sequence[str],
    documents: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a collection from a snapshot and keyed messages, treating null values as deletes."""
    messages_df = operators.include_topics(
        read_feed_stream(spark, messages, DOCUMENT_MESSAGE), topics
    )
    snapshot_df = spark.read.parquet(documents)
    collection = document_sinks.live_collection(spark, output)
    return document_sinks.maintain_collection(
        messages_df, snapshot_df, collection, checkpoint, interval
    )


def merge_documents(
    spark: SparkSession,
    messages: str,
    topics: Sequence[str],
    documents: str,
    output: str,
) -> None:
    """Upsert a batch of messages into a collection as whole documents and write the result."""
    messages_df = operators.include_topics(
        read_feed(spark, messages, DOCUMENT_MESSAGE), topics
    )
    operators.upsert_documents(
        spark.read.parquet(documents), messages_df
    ).write.parquet(output)


def rebuild_collection(
    spark: SparkSession, changes: str, documents: str, output: str
) -> None:
    """Apply a change stream of partial updates to a collection and write the result."""
    changes_df = read_feed(spark, changes, DOCUMENT_CHANGE)
    operators.apply_document_changes(
        spark.read.parquet(documents), changes_df
    ).write.parquet(output)


def publish_document_changes(
    spark: SparkSession,
    changes: str,
    documents: str,
    namespace: str,
    broker: Broker,
    checkpoint: str,
    prefix: str | None = None,
    suffix: str | None = None,
    ops: Sequence[str] | None = None,
    matches: Sequence[tuple[str, str]] = (),
    collation: str = operators.BINARY_COLLATION,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a collection's changes, with the full document attached to each update."""
    changes_df = read_feed_stream(spark, changes, DOCUMENT_CHANGE)
    filtered_df = operators.filter_changes(changes_df, ops, dict(matches), collation)
    read_documents = partial(spark.read.parquet, documents)
    return capture.publish_document_changes(
        filtered_df,
        read_documents,
        broker,
        checkpoint,
        namespace,
        prefix,
        suffix,
        interval,
    )
