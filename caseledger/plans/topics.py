"""Plans that read, copy, audit and monitor the recorded topics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from caseledger.defaults import OBSERVATION_TOPIC, WATCHED_TABLE
from caseledger.operators import topic_audits
from caseledger.operators.changes import include_tables
from caseledger.operators.messages import (
    POSITION_COLUMNS,
    decode_observations,
    decode_headers,
    value_bytes,
)
from caseledger.plans.sandbox import Sandbox
from caseledger.schemas import LONG, MESSAGE, build_schema, get_field_types
from caseledger.sources.dataset import (
    load,
    offset_ordered_deliveries,
    stream,
    unordered_deliveries,
)
from caseledger.sources.topics import RecordedTopics
from caseledger.streaming import console, monitors, topic_copies, totals
from caseledger.streaming.control import await_termination


def _load_observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "topic_messages").filter(
        col("topic") == OBSERVATION_TOPIC
    )


def tail_topic_to_console(
    spark: SparkSession, data_dir: str, topic: str = OBSERVATION_TOPIC
) -> DataFrame:
    """Stream a topic to the console and return all keys and values as strings."""
    sandbox = Sandbox(spark, "tail")
    transcript = console.topic_transcript(spark, sandbox.output)
    source = RecordedTopics(stream(spark, data_dir, "topic_messages"))
    await_termination(console.tail_topic(source, sandbox.checkpoint, topic, transcript))
    return transcript.read()


def decode_observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topics into the 56 typed observation fields; malformed payloads yield nulls."""
    return decode_observations(
        load(spark, data_dir, "topic_messages"), keep=["topic", *POSITION_COLUMNS]
    )


def replay_topic_from_time(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2021, 7, 1)
) -> DataFrame:
    """Replay the observation topic from ``start`` into a new topic and return message metadata."""
    sandbox = Sandbox(spark, "replay")
    target_topic = f"{OBSERVATION_TOPIC}.replay"
    source = RecordedTopics(stream(spark, data_dir, "topic_messages"))
    history = _load_observation_messages(spark, data_dir)
    await_termination(
        topic_copies.replay_from_time(
            source, history, start, sandbox.broker, target_topic, sandbox.checkpoint
        )
    )
    header_schema = build_schema(
        **get_field_types(MESSAGE, [*POSITION_COLUMNS, "sent_at"]), start_offset=LONG
    )
    payload_size = octet_length("value").cast("long").alias("value_bytes")
    return sandbox.broker.read(target_topic).select(
        *decode_headers(header_schema), payload_size
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both feeds by partition: offset gaps, out-of-order timestamps, tombstones and volume."""
    observations, changes = (
        load(spark, data_dir, feed).withColumn("feed", lit(feed))
        for feed in ("topic_messages", "change_messages")
    )
    partition_columns = ("feed", *topic_audits.PARTITION)
    return topic_audits.audit_offsets(observations.union(changes), partition_columns)


def lake_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (location, date) keys whose row counts differ between the CSV files and the topic."""
    lines = load(spark, data_dir, "lake_lines")
    return topic_audits.reconcile_with_lake(
        lines, _load_observation_messages(spark, data_dir)
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types observed in each topic to detect schema drift."""
    return topic_audits.field_profile(load(spark, data_dir, "topic_messages"))


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message and byte counts per topic over sliding one-hour windows."""
    sandbox = Sandbox(spark, "throughput")
    table = monitors.throughput_table(spark, sandbox.output)
    messages = stream(spark, data_dir, "topic_messages")
    await_termination(monitors.monitor_throughput(messages, table, sandbox.checkpoint))
    return table.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partition's messages, splitting on inactivity gaps over 30 minutes."""
    sandbox = Sandbox(spark, "sessions")
    sessions = monitors.DeliverySessions(spark, sandbox.output)
    messages = stream(spark, data_dir, "topic_messages")
    await_termination(monitors.monitor_sessions(messages, sessions, sandbox.checkpoint))
    return sessions.read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payloads into a new topic and return their SHA-256 digests and sizes."""
    sandbox = Sandbox(spark, "dedupe-messages")
    target_topic = f"{OBSERVATION_TOPIC}.clean"
    for messages in unordered_deliveries(spark, data_dir, "topic_messages"):
        source = RecordedTopics(messages)
        await_termination(
            topic_copies.dedupe_topic(
                source, sandbox.broker, target_topic, sandbox.checkpoint
            )
        )
    return sandbox.broker.read(target_topic).select(
        sha2("value", 256).alias("value_sha256"), value_bytes().alias("value_bytes")
    )


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly cases and deaths per location, with revisions replacing earlier values."""
    sandbox = Sandbox(spark, "weekly-totals")
    weekly_totals = totals.WeeklyTotals(spark, sandbox.output)
    for messages in unordered_deliveries(spark, data_dir, "topic_messages"):
        await_termination(
            totals.maintain_weekly_totals(
                RecordedTopics(messages), weekly_totals, sandbox.checkpoint
            )
        )
    return weekly_totals.read()


def stream_late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving observations and their lag in days behind the location's latest date."""
    sandbox = Sandbox(spark, "late-arrivals")
    late_arrivals = monitors.LateArrivals(spark, sandbox.output)
    for messages in offset_ordered_deliveries(spark, data_dir, "topic_messages"):
        await_termination(
            monitors.monitor_late_arrivals(
                RecordedTopics(messages), late_arrivals, sandbox.checkpoint
            )
        )
    return late_arrivals.read()


def stream_message_to_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each message to the matching inserts committed within the next 24 hours."""
    sandbox = Sandbox(spark, "commit-delays")
    delays = monitors.CommitDelays(spark, sandbox.output)
    source = RecordedTopics(stream(spark, data_dir, "topic_messages"))
    changes = include_tables(stream(spark, data_dir, "row_changes"), [WATCHED_TABLE])
    await_termination(
        monitors.monitor_commit_delays(source, changes, delays, sandbox.checkpoint)
    )
    return delays.read()
