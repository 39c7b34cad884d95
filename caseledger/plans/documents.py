"""Plans that transform, store and publish health site document collections."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseledger.defaults import WATCHED_TABLE, WATCHED_TABLE_TOPIC
from caseledger.jobs.report_stores import store_report_documents
from caseledger.operators import documents
from caseledger.operators.changes import include_tables, drop_deleted
from caseledger.operators.documents import IdStrategy, Route
from caseledger.operators.messages import POSITION_COLUMNS, decode_json
from caseledger.plans.sandbox import Sandbox
from caseledger.schemas import DOCUMENT, DOCUMENT_CHANGE, build_schema, get_field_types
from caseledger.sources.dataset import load, stream, unordered_deliveries
from caseledger.sources.tables import REVISION
from caseledger.sources.topics import RecordedTopics
from caseledger.streaming import capture, document_sinks, schemaless_sinks, site_views
from caseledger.streaming.control import await_termination, write_folder
from caseledger.streaming.schemaless_sinks import FieldProjection
from caseledger.workspace import materialize

# Each APPENDING_TOPIC message inserts a new document; KEYED_TOPIC messages target documents by ID.
APPENDING_TOPIC = "sourceA"
KEYED_TOPIC = "sourceB"

SITE_NAMES = {
    "key.id": "site_id",
    "value.kind": "site_kind",
    "value.amount": "doses",
    "value.props.k": "level",
}

# Change message fields excluded from storage: the schema, the before image and the new row's author.
UNSTORED_MEMBERS = (
    "schema",
    "before",
    "after.entered_by",
    "payload.before",
    "payload.after.entered_by",
)


def _filter_keyed_topic(messages: DataFrame) -> DataFrame:
    return documents.include_topics(messages, [KEYED_TOPIC])


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two topics into the default and override collections and return all documents."""
    sandbox = Sandbox(spark, "sink")
    store = document_sinks.DocumentStore(spark, sandbox.output)
    topics = [APPENDING_TOPIC, KEYED_TOPIC]
    default_route = Route("sink")
    overrides = {KEYED_TOPIC: Route(KEYED_TOPIC, IdStrategy.FROM_VALUE)}
    for messages in unordered_deliveries(spark, data_dir, "doc_messages"):
        await_termination(
            document_sinks.sink_documents(
                messages, store, sandbox.checkpoint, topics, default_route, overrides
            )
        )
    collections = (
        store.documents(name).select(
            "seq", lit(name).alias("collection"), "doc_id", "value.*"
        )
        for name in (default_route.collection, KEYED_TOPIC)
    )
    return reduce(DataFrame.union, collections).withColumnRenamed("_id", "value_id")


def publish_document_changes(
    spark: SparkSession, data_dir: str, namespace: str = "test.source"
) -> DataFrame:
    """Publish the collection's changes with full documents and return the decoded messages."""
    sandbox = Sandbox(spark, "publish-documents")
    load_stored_docs = partial(load, spark, data_dir, "stored_docs")
    for changes in unordered_deliveries(spark, data_dir, "doc_changes"):
        await_termination(
            capture.publish_document_changes(
                changes, load_stored_docs, sandbox.broker, sandbox.checkpoint, namespace
            )
        )
    metadata_types = get_field_types(
        DOCUMENT_CHANGE, ["seq", "doc_id", "op", "ts", "removed"]
    )
    messages = sandbox.broker.read(namespace)
    events = decode_json(
        messages, build_schema(**metadata_types, full_document=DOCUMENT), keep=["topic"]
    )
    return events.select(
        "seq", "topic", "doc_id", "op", "ts", "removed", "full_document"
    )


def project_document_fields(
    spark: SparkSession,
    data_dir: str,
    key_allow: Sequence[str] = ("id",),
    allow: Sequence[str] = ("_id", "amount", "props.k"),
    block: Sequence[str] = ("note", "props.src_name"),
) -> DataFrame:
    """Project message keys by allowlist, and values separately by allowlist and by blocklist."""
    return (
        load(spark, data_dir, "doc_messages")
        .transform(documents.project_fields, "key", allow=key_allow)
        .transform(documents.project_fields, "value", allow=allow, into="allowed")
        .transform(documents.project_fields, "value", block=block, into="blocked")
        .drop("value")
    )


def rename_document_fields(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = SITE_NAMES
) -> DataFrame:
    """Rename each message's key and value fields using an explicit mapping."""
    return documents.rename_fields(load(spark, data_dir, "doc_messages"), mapping)


def rename_document_fields_by_pattern(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str]] = (("^src_", "source_"), ("^_", "doc_")),
) -> DataFrame:
    """Rename each message's key and value fields using regular expressions."""
    messages = load(spark, data_dir, "doc_messages")
    return documents.rename_fields_by_pattern(messages, ["key", "value"], rules)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch of full documents into the stored collection; write and return the result."""
    messages = _filter_keyed_topic(load(spark, data_dir, "doc_messages"))
    merged = documents.upsert_documents(load(spark, data_dir, "stored_docs"), messages)
    return materialize(merged, "collection")


def upsert_documents_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a keyed stream into the stored collection, treating null values as tombstones."""
    sandbox = Sandbox(spark, "live-collection")
    collection = document_sinks.live_collection(spark, sandbox.output)
    stored_docs = load(spark, data_dir, "stored_docs")
    for messages in unordered_deliveries(spark, data_dir, "doc_messages"):
        keyed_messages = _filter_keyed_topic(messages)
        await_termination(
            document_sinks.maintain_collection(
                keyed_messages, stored_docs, collection, sandbox.checkpoint
            )
        )
    return drop_deleted(collection.read())


def sync_collection_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the watched table to a collection directly from its JSON change messages."""
    sandbox = Sandbox(spark, "mirror")
    collection = document_sinks.mirror_collection(spark, sandbox.output)
    for messages in unordered_deliveries(spark, data_dir, "change_messages"):
        source = RecordedTopics(messages)
        await_termination(
            document_sinks.mirror_table(
                source, collection, sandbox.checkpoint, WATCHED_TABLE_TOPIC
            )
        )
    return drop_deleted(collection.read()).drop(*POSITION_COLUMNS)


def apply_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the collection from its snapshot and a change stream of partial updates."""
    stored_docs = load(spark, data_dir, "stored_docs")
    changes = load(spark, data_dir, "doc_changes")
    return documents.apply_document_changes(stored_docs, changes)


def filter_document_changes(
    spark: SparkSession, data_dir: str, kind: str = "clinic"
) -> DataFrame:
    """Return insert, update and replace events for one site kind, ignoring case and accents."""
    sandbox = Sandbox(spark, "filter-changes")
    write_events = documents.filter_changes(
        stream(spark, data_dir, "doc_changes"),
        ops=("insert", "update", "replace"),
        matches={"doc.kind": kind},
        collation=documents.CASE_ACCENT_INSENSITIVE_COLLATION,
    )
    site_columns = [
        "doc.kind",
        "doc.location",
        "doc.amount",
        col("doc.props.k").alias("level"),
    ]
    projected = write_events.select("seq", "doc_id", "op", "ts", *site_columns)
    await_termination(write_folder(projected, sandbox.output, sandbox.checkpoint))
    return spark.read.schema(projected.schema).parquet(sandbox.output)


def report_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily report as one nested document per location and month."""
    observations = load(spark, data_dir, "observations")
    collection = store_report_documents(
        observations, Sandbox(spark, "report-documents").output
    )
    return collection.read().drop(REVISION)


def store_schemaless_documents(
    spark: SparkSession,
    data_dir: str,
    key_fields: FieldProjection = FieldProjection(allow=("row_id",)),
    value_fields: FieldProjection = FieldProjection(block=UNSTORED_MEMBERS),
) -> DataFrame:
    """Store a stream with schema drift as JSON documents, one collection per topic."""
    sandbox = Sandbox(spark, "schemaless")
    collections = schemaless_sinks.JsonCollections(spark, sandbox.output)
    for messages in unordered_deliveries(spark, data_dir, "drift_messages"):
        job_args = (messages, collections, sandbox.checkpoint, key_fields, value_fields)
        await_termination(schemaless_sinks.store_json_documents(*job_args))
    return collections.read().drop("sent_at")


def site_view_from_two_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a view joining each site to its location's latest rates as both feeds change."""
    sandbox = Sandbox(spark, "site-view")
    view = site_views.SiteView(spark, sandbox.output)
    sites = load(spark, data_dir, "stored_docs")
    table_snapshot = load(spark, data_dir, "snapshot_old")
    feeds = (
        unordered_deliveries(spark, data_dir, table)
        for table in ("doc_messages", "row_changes")
    )
    for messages, row_changes in zip(*feeds, strict=True):
        inputs = (
            _filter_keyed_topic(messages),
            sites,
            include_tables(row_changes, [WATCHED_TABLE]),
            table_snapshot,
        )
        await_termination(
            site_views.maintain_site_view(*inputs, view, sandbox.checkpoint)
        )
    return view.read()
