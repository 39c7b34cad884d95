"""Change data capture (CDC) jobs that publish table and document changes to topics."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseledger.defaults import CHANGE_TOPIC_PREFIX, WATCHED_TABLE
from caseledger.files import Folder, HighWaterMark
from caseledger.operators.change_history import find_stale_pages
from caseledger.operators.change_messages import decode_published, encode_changes
from caseledger.operators.changes import (
    ROW_KEY,
    dedupe_changes,
    include_tables,
    route_changes,
    snapshot_to_changes,
    topic_name,
)
from caseledger.operators.documents import DOCUMENT_KEY, lookup_documents
from caseledger.operators.messages import encode_json
from caseledger.schemas import MESSAGE_ORDER, ROW_CHANGE
from caseledger.sources.topics import Broker, TopicSource, subscribe_all
from caseledger.streaming.control import (
    cached,
    write_batches,
    write_folder,
    write_topics,
)

INVALIDATION_TOPIC = "report-invalidations"


def _write_in_order(
    messages_df: DataFrame, broker: Broker, checkpoint: str, interval: str | None
) -> StreamingQuery:
    def publish_batch(batch_df: DataFrame, token: str) -> None:
        # Cache the batch: sorting scans it twice, and a stateful stream must compute it only once.
        with cached(batch_df):
            broker.publish(batch_df, token)

    return write_batches(messages_df, publish_batch, checkpoint, interval)


def forward_changes(
    changes_df: DataFrame,
    broker: Broker,
    checkpoint: str,
    tables: Sequence[str] = (WATCHED_TABLE,),
    prefix: str | None = CHANGE_TOPIC_PREFIX,
    suffix: str | None = None,
    interval: str | None = None,
    keys: Sequence[str] = ROW_KEY,
) -> StreamingQuery:
    """Publish each listed table's changes to its topic, keyed by row, without deduplicating."""
    routed_df = route_changes(include_tables(changes_df, tables), prefix, suffix)
    return _write_in_order(
        encode_changes(routed_df, keys), broker, checkpoint, interval
    )


def capture_tables(
    changes_df: DataFrame,
    snapshots: Mapping[str, DataFrame],
    broker: Broker,
    checkpoint: str,
    tables: Sequence[str] = (WATCHED_TABLE,),
    prefix: str | None = CHANGE_TOPIC_PREFIX,
    suffix: str | None = None,
    interval: str | None = None,
    keys: Sequence[str] = ROW_KEY,
) -> StreamingQuery:
    """Publish each listed table's snapshot as inserts, followed by its deduplicated changes.

    A table without a snapshot starts empty. The checkpoint tracks which snapshots have been
    published. Within a micro-batch, each row's changes are published in log order.
    """

    def build_messages(events_df: DataFrame, is_snapshot: bool) -> DataFrame:
        flagged_df = events_df.withColumn("is_snapshot", lit(is_snapshot))
        return encode_changes(route_changes(flagged_df, prefix, suffix), keys)

    checkpoint_dir = Folder(changes_df.sparkSession, checkpoint)
    snapshot_markers = checkpoint_dir / "snapshots"
    capture_id = _get_or_create_id(checkpoint_dir / "id")
    for table in tables:
        if table in snapshots and not (snapshot_markers / table).exists():
            inserts_df = build_messages(
                snapshot_to_changes(snapshots[table], table, keys), is_snapshot=True
            )
            broker.publish(
                inserts_df.drop(MESSAGE_ORDER), f"snapshot-{table}-{capture_id}"
            )
            (snapshot_markers / table).create()
    log_df = dedupe_changes(include_tables(changes_df, tables), keys=keys)
    return _write_in_order(
        build_messages(log_df, is_snapshot=False), broker, f"{checkpoint}/log", interval
    )


def publish_log(
    log_df: DataFrame,
    broker: Broker,
    checkpoint: str,
    prefix: str | None = CHANGE_TOPIC_PREFIX,
    keys: Sequence[str] = ROW_KEY,
) -> None:
    """Deduplicate a stored change log and publish it to per-table topics in commit order.

    A consumer that keeps the latest message per key ends up with the correct state. Later runs
    append only changes after the last published ``seq``. Each run's upper bound is checkpointed
    before publishing, so a failed run is retried with the same changes even if the log has grown.
    """
    checkpoint_dir = Folder(log_df.sparkSession, checkpoint)
    seq = col("seq")
    planned_seq, published_seq = (
        HighWaterMark(checkpoint_dir / name) for name in ("planned", "published")
    )

    def get_unpublished() -> DataFrame:
        return (
            log_df
            if published_seq.read() is None
            else log_df.filter(seq > published_seq.read())
        )

    def publish_planned() -> None:
        if (end_seq := planned_seq.read()) != published_seq.read():
            pending_df = route_changes(
                dedupe_changes(get_unpublished().filter(seq <= end_seq), keys=keys),
                prefix,
            )
            broker.publish(
                encode_changes(pending_df, keys),
                f"log-{end_seq}-{_get_or_create_id(checkpoint_dir / 'id')}",
            )
            published_seq.raise_to(end_seq)

    publish_planned()
    if (max_seq := get_unpublished().agg(F.max(seq)).first()[0]) is not None:
        planned_seq.raise_to(max_seq)
        publish_planned()


def _get_or_create_id(folder: Folder) -> str:
    """Return the ID persisted in the folder, generating a random one on first use."""
    if not folder.names():
        (folder / uuid.uuid4().hex).create()
    return folder.names()[0]


def record_changes(
    source: TopicSource,
    topics: Sequence[str],
    folder: str,
    checkpoint: str,
    interval: str | None = None,
    schema: StructType = ROW_CHANGE,
    keys: Sequence[str] = ROW_KEY,
) -> StreamingQuery:
    """Consume changes from the given topics and append them to a feed for downstream jobs."""
    decoded_df = decode_published(
        subscribe_all(source, topics), layout=schema, keys=keys
    )
    changes_df = decoded_df.dropna(subset=["seq", *keys, "op"]).select(schema.names)
    return write_folder(changes_df, folder, checkpoint, interval)


def publish_document_changes(
    changes_df: DataFrame,
    load_collection: Callable[[], DataFrame],
    broker: Broker,
    checkpoint: str,
    namespace: str,
    prefix: str | None = None,
    suffix: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a collection's deduplicated changes, enriching updates with the full document.

    ``namespace``, such as ``test.source``, identifies the database and collection. The collection
    is reloaded for every micro-batch so that lookups find newly added documents.
    """
    topic = topic_name(prefix, namespace, suffix)

    def publish_batch(batch_df: DataFrame, token: str) -> None:
        with cached(batch_df):
            enriched_df = lookup_documents(batch_df, load_collection())
            broker.publish(
                encode_json(enriched_df, topic, key=DOCUMENT_KEY, order="seq"), token
            )

    return write_batches(
        dedupe_changes(changes_df), publish_batch, checkpoint, interval
    )


def publish_invalidations(
    changes_df: DataFrame,
    broker: Broker,
    checkpoint: str,
    topic: str = INVALIDATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish cache invalidations for stale report pages, one per page, hour and micro-batch.

    A one-hour trigger interval therefore gives hourly notifications. Counts are cumulative, so a
    late change re-emits its hour, and the message with the highest change count takes precedence.
    """
    messages_df = encode_json(
        find_stale_pages(changes_df), topic, key=["location", "month"]
    )
    return write_topics(messages_df, broker, checkpoint, interval, mode="update")
