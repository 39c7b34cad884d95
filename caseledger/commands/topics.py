"""Commands that consume, copy and monitor topics."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import OBSERVATION_TOPIC, SCHEMA_HISTORY_TOPIC, WATCHED_TABLE
from caseledger.jobs import exports
from caseledger.operators.changes import include_tables
from caseledger.schemas import ROW_CHANGE
from caseledger.sources.feeds import read_feed_stream
from caseledger.sources.topics import Broker
from caseledger.streaming import (
    document_sinks,
    evolving_replicas,
    monitors,
    report_loads,
    topic_copies,
    totals,
)

# View name -> (job, store factory) for views maintained from a single topic.
TOPIC_VIEWS = {
    "report": (report_loads.upsert_report, report_loads.current_report),
    "accounted-report": (
        report_loads.load_report_with_quarantine,
        report_loads.LoadOutcomeTables,
    ),
    "weekly-totals": (totals.maintain_weekly_totals, totals.WeeklyTotals),
    "late-arrivals": (monitors.monitor_late_arrivals, monitors.LateArrivals),
    "mirror": (document_sinks.mirror_table, document_sinks.mirror_collection),
}

# Like TOPIC_VIEWS, for jobs that take a message stream from any number of topics.
MESSAGE_VIEWS = {
    "throughput": (monitors.monitor_throughput, monitors.throughput_table),
    "sessions": (monitors.monitor_sessions, monitors.DeliverySessions),
    "replicas": (
        evolving_replicas.maintain_evolving_replicas,
        evolving_replicas.EvolvingReplicas,
    ),
}


def follow_topic(
    spark: SparkSession,
    topic_view: str,
    broker: Broker,
    output: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a materialized view (report, totals, monitor or replica) from a topic."""
    if topic_view in MESSAGE_VIEWS:
        job, store_factory = MESSAGE_VIEWS[topic_view]
        return job(
            broker.subscribe(topic), store_factory(spark, output), checkpoint, interval
        )
    job, store_factory = TOPIC_VIEWS[topic_view]
    return job(
        broker, store_factory(spark, output), checkpoint, topic, interval=interval
    )


def recover_quarantined(
    spark: SparkSession,
    accounted_report: str,
    broker: Broker,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Repair and republish the messages quarantined by the accounted-report view."""
    tables = report_loads.LoadOutcomeTables(spark, accounted_report)
    return report_loads.recover_quarantined(tables, broker, checkpoint, topic, interval)


def replay(
    spark: SparkSession,
    broker: Broker,
    start: datetime,
    target: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
) -> StreamingQuery:
    """Replay a topic into a target topic, starting from a timestamp."""
    history_df = broker.read(topic)
    return topic_copies.replay_from_time(
        broker, history_df, start, broker, target, checkpoint, topic
    )


def dedupe_topic(
    spark: SparkSession,
    broker: Broker,
    target: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Copy a topic to a target topic, deduplicating messages by value."""
    return topic_copies.dedupe_topic(
        broker, broker, target, checkpoint, topic, interval
    )


def schema_history(
    spark: SparkSession, broker: Broker, topic: str, target: str = SCHEMA_HISTORY_TOPIC
) -> None:
    """Publish a CDC topic's schema history, recording when each field appeared."""
    exports.export_schema_history(broker.read(topic), broker, target)


def match_commits(
    spark: SparkSession,
    broker: Broker,
    changes: str,
    output: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = WATCHED_TABLE,
    interval: str | None = None,
) -> StreamingQuery:
    """Measure the latency between a topic's messages and the matching table inserts."""
    changes_df = include_tables(read_feed_stream(spark, changes, ROW_CHANGE), [table])
    delay_store = monitors.CommitDelays(spark, output)
    return monitors.monitor_commit_delays(
        broker, changes_df, delay_store, checkpoint, topic, interval
    )
