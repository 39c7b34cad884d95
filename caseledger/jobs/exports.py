"""Jobs that export tables to topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from caseledger.defaults import (
    CHANGE_TOPIC_PREFIX,
    REPORT_TABLE,
    REPORT_TOPIC,
    SCHEMA_HISTORY_TOPIC,
    WATCHED_TABLE,
)
from caseledger.files import Folder, HighWaterMark
from caseledger.functions.dates import utc_now
from caseledger.operators.change_messages import encode_changes, schema_history
from caseledger.operators.changes import (
    ROW_KEY,
    change_log_schema,
    diff_snapshots,
    is_delete,
    route_changes,
)
from caseledger.operators.messages import encode_json
from caseledger.operators.skew import with_global_rank
from caseledger.schemas import (
    LONG,
    REPORT,
    REPORT_FIELDS,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.database import Database
from caseledger.sources.tables import REVISION, KeyedTable
from caseledger.sources.topics import Broker
from caseledger.workspace import materialize

REPORT_CHANGE_SCHEMA = build_schema(row_id=LONG, op=STRING, **get_field_types(REPORT))


def export_table(
    database: Database,
    broker: Broker,
    table: str = REPORT_TABLE,
    topic: str = REPORT_TOPIC,
    partition_column: str | None = None,
) -> None:
    """Read a table in parallel range partitions and publish each row as a keyless JSON message."""
    broker.publish(encode_json(database.read(table, partition_column), topic))


def export_schema_history(
    messages: DataFrame, broker: Broker, topic: str = SCHEMA_HISTORY_TOPIC
) -> None:
    """Publish when each field appeared in a change feed, keyed by table and field."""
    broker.publish(
        encode_json(schema_history(messages), topic, key=["source_table", "field"])
    )


class _Outbox:
    """Stores the latest change per key. Changes are persisted, published, then marked as sent.

    If a run fails partway, the next run publishes any changes not yet marked as sent.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.changes = KeyedTable(spark, f"{path}/changes", schema, keys)
        self._sent = HighWaterMark(Folder(spark, f"{path}/sent"))

    def unsent(self) -> DataFrame:
        return self.changes.merged_after(self._sent.read() or 0).drop(REVISION)

    def mark_sent(self) -> None:
        self._sent.raise_to(self.changes.revision)


class IncrementalExport:
    """Publishes only the report rows that changed since the last export."""

    def __init__(self, spark: SparkSession, path: str):
        self._outbox = _Outbox(spark, path, REPORT_CHANGE_SCHEMA, ROW_KEY)

    def assume_exported(self, report: DataFrame) -> None:
        """Bootstrap state from a report consumers already have; a no-op after the first export."""
        if self._outbox.changes.revision == 0:
            self._outbox.changes.initialize(report.withColumn("op", lit("c")))
            self._outbox.mark_sent()

    def export(
        self, report: DataFrame, broker: Broker, topic: str = REPORT_TOPIC
    ) -> None:
        """Publish inserts and updates with their new values and deletes with their old ones."""
        change_table = self._outbox.changes
        exported = (
            change_table.read().filter(~is_delete()).select(*ROW_KEY, *REPORT_FIELDS)
        )
        changes = diff_snapshots(exported, report).withColumn(
            "row", coalesce("after", "before")
        )
        change_table.merge(changes.select(*ROW_KEY, "op", "row.*"))
        broker.publish(encode_json(self._outbox.unsent(), topic, key=ROW_KEY))
        self._outbox.mark_sent()


def poll_table(
    snapshot: DataFrame,
    broker: Broker,
    state_dir: str,
    table: str = WATCHED_TABLE,
    prefix: str | None = CHANGE_TOPIC_PREFIX,
    keys: Sequence[str] = ROW_KEY,
) -> None:
    """Diff a table ``snapshot`` against the last poll and publish the changes to a keyed topic.

    Provides change data capture (CDC) without access to the transaction log, but misses
    intermediate states between polls. ``seq`` increases across polls, in key order within each.
    """
    log_schema = change_log_schema(snapshot.schema, keys)
    outbox_schema = StructType(
        [field for field in log_schema if field.name not in ("tx_id", "source_table")]
    )
    outbox = _Outbox(snapshot.sparkSession, state_dir, outbox_schema, keys)
    previous = outbox.changes.read()
    last_seq = previous.agg(F.max("seq")).first()[0] or 0
    changes = diff_snapshots(
        previous.filter(~is_delete()).select(*keys, "after.*"), snapshot, keys
    )
    # Materialize before ranking so the source is read only once, as it may have concurrent writes.
    ordered = changes.orderBy(*keys).withColumn("_place", monotonically_increasing_id())
    ranked = with_global_rank(materialize(ordered, "differences"), "_place", "seq")
    outbox.changes.merge(
        ranked.withColumns({"seq": col("seq") + last_seq, "ts": utc_now()})
    )
    unsent = outbox.unsent().withColumn("source_table", lit(table))
    broker.publish(encode_changes(route_changes(unsent, prefix), keys))
    outbox.mark_sent()
