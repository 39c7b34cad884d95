"""Change data capture (CDC) commands that publish, apply and compact table changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseledger.defaults import CHANGE_TOPIC_PREFIX, WATCHED_TABLE, WATCHED_TABLE_TOPIC
from caseledger.jobs import exports
from caseledger.operators.change_history import build_row_versions
from caseledger.operators.changes import (
    ROW_KEY,
    change_log_schema,
    compact_changes,
    dedupe_changes,
    include_tables,
)
from caseledger.schemas import ROW_CHANGE
from caseledger.sources.database import Database
from caseledger.sources.feeds import infer_feed_schema, read_feed_stream, read_feed
from caseledger.sources.topics import Broker
from caseledger.streaming import capture, replicas, totals
from caseledger.streaming.control import write_folder

# View name -> (job, store factory) for views maintained from a table's snapshot and change log.
TABLE_VIEWS = {
    "report": (replicas.maintain_report, replicas.report_by_row),
    "location-totals": (totals.maintain_location_totals, totals.LocationTotals),
}


def _read_change_log_stream(
    spark: SparkSession, folder: str, default: StructType = ROW_CHANGE
) -> DataFrame:
    return read_feed_stream(spark, folder, infer_feed_schema(spark, folder, default))


def _read_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, infer_feed_schema(spark, folder, ROW_CHANGE))


def _read_log_and_snapshots(
    spark: SparkSession,
    folder: str,
    paths: Sequence[tuple[str, str]],
    keys: Sequence[str],
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the change log stream and the table snapshots.

    If the log has no files yet, its schema is derived from the first snapshot.
    """
    snapshot_dfs = {name: spark.read.parquet(path) for name, path in paths}
    schemas = (change_log_schema(df.schema, keys) for df in snapshot_dfs.values())
    return (
        _read_change_log_stream(spark, folder, next(schemas, ROW_CHANGE)),
        snapshot_dfs,
    )


def capture_tables(
    spark: SparkSession,
    changes: str,
    broker: Broker,
    checkpoint: str,
    tables: Sequence[str] = (WATCHED_TABLE,),
    snapshots: Sequence[tuple[str, str]] = (),
    prefix: str = CHANGE_TOPIC_PREFIX,
    suffix: str | None = None,
    keys: Sequence[str] = ROW_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each table's initial snapshot, then its changes, to a keyed CDC topic."""
    changes_df, snapshot_dfs = _read_log_and_snapshots(spark, changes, snapshots, keys)
    return capture.capture_tables(
        changes_df,
        snapshot_dfs,
        broker,
        checkpoint,
        tables,
        prefix,
        suffix,
        interval,
        keys,
    )


def poll_table(
    spark: SparkSession,
    database: Database,
    broker: Broker,
    checkpoint: str,
    table: str = WATCHED_TABLE,
    prefix: str = CHANGE_TOPIC_PREFIX,
    keys: Sequence[str] = ROW_KEY,
) -> None:
    """Publish the changes to a database table since the last poll."""
    # Partition the read by key so concurrent updates cannot move a row between partitions.
    exports.poll_table(
        database.read(table, keys[0]), broker, checkpoint, table, prefix, keys
    )


def publish_log(
    spark: SparkSession,
    changes: str,
    broker: Broker,
    checkpoint: str,
    prefix: str = CHANGE_TOPIC_PREFIX,
    keys: Sequence[str] = ROW_KEY,
) -> None:
    """Publish new change log entries in commit order, so each key's last message is current."""
    capture.publish_log(
        _read_change_log(spark, changes), broker, checkpoint, prefix, keys
    )


def route_changes(
    spark: SparkSession,
    changes: str,
    broker: Broker,
    checkpoint: str,
    tables: Sequence[str] = (WATCHED_TABLE,),
    prefix: str = CHANGE_TOPIC_PREFIX,
    suffix: str | None = None,
    keys: Sequence[str] = ROW_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Route each listed table's changes to its own topic, without deduplicating redeliveries."""
    changes_df = _read_change_log_stream(spark, changes)
    return capture.forward_changes(
        changes_df, broker, checkpoint, tables, prefix, suffix, interval, keys
    )


def record_changes(
    spark: SparkSession,
    broker: Broker,
    output: str,
    checkpoint: str,
    topics: Sequence[str] = (WATCHED_TABLE_TOPIC,),
    snapshot: str | None = None,
    keys: Sequence[str] = ROW_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Write CDC topics to a change log folder that other commands can stream from."""
    schema = (
        change_log_schema(spark.read.parquet(snapshot).schema, keys)
        if snapshot
        else ROW_CHANGE
    )
    return capture.record_changes(
        broker, topics, output, checkpoint, interval, schema, keys
    )


def dedupe_log(
    spark: SparkSession,
    changes: str,
    output: str,
    checkpoint: str,
    within: str | None = None,
    keys: Sequence[str] = ROW_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate a change log and append the result to a folder."""
    deduped_df = dedupe_changes(_read_change_log_stream(spark, changes), within, keys)
    return write_folder(deduped_df, output, checkpoint, interval)


def replicate(
    spark: SparkSession,
    changes: str,
    output: str,
    checkpoint: str,
    snapshots: Sequence[tuple[str, str]] = (),
    keys: Sequence[str] = ROW_KEY,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain replicas of all captured tables."""
    changes_df, snapshot_dfs = _read_log_and_snapshots(spark, changes, snapshots, keys)
    table = replicas.replica_table(spark, output, changes_df.schema, keys)
    return replicas.maintain_replicas(
        changes_df, snapshot_dfs, table, checkpoint, interval
    )


def follow_table(
    spark: SparkSession,
    table_view: str,
    changes: str,
    snapshot: str,
    output: str,
    checkpoint: str,
    table: str = WATCHED_TABLE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the report or location totals from a table's snapshot and change log."""
    job, store_factory = TABLE_VIEWS[table_view]
    changes_df = include_tables(_read_change_log_stream(spark, changes), [table])
    snapshot_df = spark.read.parquet(snapshot)
    return job(
        changes_df,
        snapshot_df,
        store_factory(spark, output),
        checkpoint,
        interval=interval,
    )


def invalidate_caches(
    spark: SparkSession,
    changes: str,
    broker: Broker,
    checkpoint: str,
    table: str = WATCHED_TABLE,
    target: str = capture.INVALIDATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish cache invalidations for a table's changes, by report page and hour."""
    changes_df = include_tables(_read_change_log_stream(spark, changes), [table])
    return capture.publish_invalidations(
        changes_df, broker, checkpoint, target, interval
    )


def compact_log(
    spark: SparkSession, changes: str, output: str, keys: Sequence[str] = ROW_KEY
) -> None:
    """Compact a change log to one net change per row, for consumers that are catching up."""
    compact_changes(
        _read_change_log(spark, changes), ["source_table", *keys]
    ).write.parquet(output)


def row_history(
    spark: SparkSession,
    changes: str,
    snapshot: str,
    output: str,
    table: str = WATCHED_TABLE,
) -> None:
    """Write every version of a table's rows with its validity range (SCD Type 2)."""
    changes_df = include_tables(_read_change_log(spark, changes), [table])
    build_row_versions(changes_df, spark.read.parquet(snapshot)).write.parquet(output)
