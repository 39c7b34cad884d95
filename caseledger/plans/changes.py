"""Change data capture (CDC): publish, replay, replicate and audit source database changes."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseledger.defaults import (
    CHANGE_TOPIC_PREFIX,
    SCHEMA_HISTORY_TOPIC,
    WATCHED_TABLE,
    WATCHED_TABLE_TOPIC,
)
from caseledger.jobs.exports import export_schema_history, poll_table
from caseledger.operators import change_history, changes
from caseledger.operators.change_messages import decode_changes, decode_published
from caseledger.operators.keyed import latest_per_key
from caseledger.operators.messages import POSITION_COLUMNS, decode_json
from caseledger.operators.replay_groups import assign_replay_groups
from caseledger.operators.skew import preceding_sum_scan, with_window_scans
from caseledger.plans.sandbox import Sandbox
from caseledger.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    ROW_CHANGE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from caseledger.sources.dataset import (
    load,
    offset_ordered_deliveries,
    stream,
    unordered_deliveries,
)
from caseledger.streaming import capture, evolving_replicas, replicas, totals
from caseledger.streaming.control import await_termination, write_folder
from caseledger.workspace import materialize


def _filter_watched_table(log: DataFrame) -> DataFrame:
    return changes.include_tables(log, [WATCHED_TABLE])


def _load_log_and_base(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _filter_watched_table(load(spark, data_dir, "row_changes")), load(
        spark, data_dir, "snapshot_old"
    )


def capture_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watched table's snapshot, then its changes, and return the decoded events."""
    sandbox = Sandbox(spark, "capture")
    snapshots = {WATCHED_TABLE: load(spark, data_dir, "snapshot_old")}
    for log in unordered_deliveries(spark, data_dir, "row_changes"):
        await_termination(
            capture.capture_tables(log, snapshots, sandbox.broker, sandbox.checkpoint)
        )
    fields = ["is_snapshot", "seq", "op", "ts", "before", "after"]
    events = decode_published(sandbox.broker.read(WATCHED_TABLE_TOPIC), fields)
    return changes.flatten_images(
        events.select("topic", "is_snapshot", "row_id", *fields[1:])
    )


def poll_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the watched table's snapshots instead of its log and return the published events."""
    sandbox = Sandbox(spark, "poll")
    for snapshot_name in ("snapshot_old", "snapshot_new"):
        poll_table(load(spark, data_dir, snapshot_name), sandbox.broker, sandbox.output)
    messages = sandbox.broker.read(WATCHED_TABLE_TOPIC)
    events = decode_published(messages, ["seq", "op", "before", "after"])
    return changes.flatten_images(events.drop("topic"))


def route_changes(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (WATCHED_TABLE, "covid_archive"),
) -> DataFrame:
    """Route changes for ``tables`` to one topic per table and return the published events."""
    sandbox = Sandbox(spark, "route")
    log = stream(spark, data_dir, "row_changes")
    await_termination(
        capture.forward_changes(
            log, sandbox.broker, sandbox.checkpoint, tables, suffix="changes"
        )
    )
    topic_dfs = (
        sandbox.broker.read(f"{CHANGE_TOPIC_PREFIX}.{table}.changes")
        for table in tables
    )
    events = decode_published(
        reduce(DataFrame.union, topic_dfs), ["source_table", "seq", "op", "ts"]
    )
    return events.select("topic", "source_table", "row_id", "seq", "op", "ts")


def publish_changes_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored log in commit order and return each message with its per-key position."""
    sandbox = Sandbox(spark, "ordered-log")
    capture.publish_log(
        load(spark, data_dir, "row_changes"), sandbox.broker, sandbox.checkpoint
    )
    topic_dfs = map(
        sandbox.broker.read, sandbox.broker.topics() or [WATCHED_TABLE_TOPIC]
    )
    position_cols = ["topic", *POSITION_COLUMNS]
    events = decode_published(
        reduce(DataFrame.union, topic_dfs), ["seq", "op", "ts"], keep=position_cols
    )
    events = materialize(events, "events")
    events = with_window_scans(
        events, ["topic", "row_id"], "offset_no", earlier=preceding_sum_scan(lit(1))
    )
    key_position = (col("earlier") + 1).alias("key_position")
    return events.select("seq", *position_cols, "row_id", "op", "ts", key_position)


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that turn the old snapshot into the new one."""
    old = load(spark, data_dir, "snapshot_old")
    new = load(spark, data_dir, "snapshot_new")
    return changes.flatten_images(changes.diff_snapshots(old, new))


def decode_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode JSON messages into typed changes, flagging tombstones and malformed messages."""
    return decode_changes(load(spark, data_dir, "change_messages"))


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish when each payload field first and last appeared, and return the decoded messages."""
    broker = Sandbox(spark, "schema-history").broker
    export_schema_history(load(spark, data_dir, "change_messages"), broker)
    entry_schema = build_schema(
        source_table=STRING,
        field=STRING,
        first_seq=LONG,
        last_seq=LONG,
        changes=LONG,
        added_later=BOOLEAN,
    )
    return decode_json(broker.read(SCHEMA_HISTORY_TOPIC), entry_schema)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log to the old snapshot and return the watched table's current state."""
    log, base = _load_log_and_base(spark, data_dir)
    return changes.apply_changes(log, base=base)


def dedupe_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream across restarts and append it to a file sink."""
    sandbox = Sandbox(spark, "dedupe-changes")
    for log in unordered_deliveries(spark, data_dir, "row_changes"):
        await_termination(
            write_folder(
                changes.dedupe_changes(log), sandbox.output, sandbox.checkpoint
            )
        )
    return changes.flatten_images(spark.read.schema(ROW_CHANGE).parquet(sandbox.output))


def evolve_replica_schema(
    spark: SparkSession, data_dir: str, feed: str = "change_messages"
) -> DataFrame:
    """Replicate every table in the JSON change feed with schema evolution and return all rows."""
    sandbox = Sandbox(spark, "evolving-replicas")
    tables = evolving_replicas.EvolvingReplicas(spark, sandbox.output)
    for messages in offset_ordered_deliveries(spark, data_dir, feed):
        await_termination(
            evolving_replicas.maintain_evolving_replicas(
                messages, tables, sandbox.checkpoint
            )
        )
    return tables.read_all()


def stream_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replicas of all captured tables after an out-of-order stream with restarts."""
    sandbox = Sandbox(spark, "replicas")
    table = replicas.replica_table(spark, sandbox.output)
    snapshots = {WATCHED_TABLE: load(spark, data_dir, "snapshot_old")}
    for log in unordered_deliveries(spark, data_dir, "row_changes", count=3):
        await_termination(
            replicas.maintain_replicas(log, snapshots, table, sandbox.checkpoint)
        )
    return table.read()


def report_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate report from the old snapshot and update it from the change stream."""
    sandbox = Sandbox(spark, "report-from-changes")
    report = replicas.report_by_row(spark, sandbox.output)
    snapshot = load(spark, data_dir, "snapshot_old")
    for log in unordered_deliveries(spark, data_dir, "row_changes"):
        await_termination(
            replicas.maintain_report(
                _filter_watched_table(log), snapshot, report, sandbox.checkpoint
            )
        )
    return changes.drop_deleted(report.read()).drop("last_seq")


def location_totals_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain row, case and death totals per location from the change stream."""
    sandbox = Sandbox(spark, "location-totals")
    totals_table = totals.LocationTotals(spark, sandbox.output)
    snapshot = load(spark, data_dir, "snapshot_old")
    for log in unordered_deliveries(spark, data_dir, "row_changes"):
        await_termination(
            totals.maintain_location_totals(
                _filter_watched_table(log), snapshot, totals_table, sandbox.checkpoint
            )
        )
    return totals_table.read()


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: every row version with its validity interval."""
    return materialize(
        change_history.build_row_versions(*_load_log_and_base(spark, data_dir)),
        "history",
    )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2021, 8, 1), date(2022, 1, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Return point-in-time snapshots of the watched table at the start of each of ``days``."""
    return change_history.tables_as_of(*_load_log_and_base(spark, data_dir), days)


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the replica built from the log and the new snapshot."""
    new_snapshot = load(spark, data_dir, "snapshot_new")
    return change_history.reconcile(*_load_log_and_base(spark, data_dir), new_snapshot)


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events inconsistent with their row's previous state, which suggest lost changes."""
    return change_history.audit_change_log(*_load_log_and_base(spark, data_dir))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log compacted to one net change per row, for consumers catching up."""
    compacted = changes.compact_changes(load(spark, data_dir, "row_changes"))
    return changes.flatten_images(materialize(compacted, "compacted-log"))


def changed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which columns are corrected, filled or cleared per table and month."""
    return change_history.summarise_field_changes(load(spark, data_dir, "row_changes"))


def cache_invalidations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cache invalidations for report pages and return the latest per page and hour."""
    sandbox = Sandbox(spark, "invalidations")
    log = _filter_watched_table(stream(spark, data_dir, "row_changes"))
    await_termination(
        capture.publish_invalidations(log, sandbox.broker, sandbox.checkpoint)
    )
    key_fields = {"location": STRING, "month": DATE, "hour_start": TIMESTAMP}
    schema = build_schema(**key_fields, changes=LONG, last_seq=LONG)
    invalidations = decode_json(sandbox.broker.read(capture.INVALIDATION_TOPIC), schema)
    return latest_per_key(invalidations, list(key_fields), ["changes"])


def transaction_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign transactions to independent groups that can be replayed in parallel."""
    return assign_replay_groups(load(spark, data_dir, "row_changes"))
