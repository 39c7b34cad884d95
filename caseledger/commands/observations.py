"""Commands that ingest CSV observations, build the report and export it to consumers."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import (
    OBSERVATION_TOPIC,
    REPORT_CUTOFF,
    REPORT_TABLE,
    REPORT_TOPIC,
)
from caseledger.jobs import end_to_end, exports, report_stores
from caseledger.operators.changes import ROW_KEY
from caseledger.operators.report import rate_report
from caseledger.sources.database import Database
from caseledger.sources.tables import AppendTable
from caseledger.sources.topics import Broker
from caseledger.streaming import console, report_loads
from caseledger.streaming import ingest as ingests
from caseledger.streaming.control import stop_after
from caseledger.workspace import create_workspace


def ingest(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    max_files: int = 1,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream CSV files into a topic, one JSON message per line."""
    return ingests.ingest(
        spark, folder, broker, checkpoint, topic, max_files, interval=interval
    )


def load_report(
    spark: SparkSession,
    broker: Broker,
    database: Database,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = REPORT_TABLE,
    cutoff: date = REPORT_CUTOFF,
    exactly_once: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Derive the rate report from a topic and append it to a table."""
    job = (
        report_loads.load_report_exactly_once
        if exactly_once
        else report_loads.load_report
    )
    return job(broker, database, checkpoint, topic, table, cutoff, interval=interval)


def export_report(
    spark: SparkSession,
    database: Database,
    broker: Broker,
    table: str = REPORT_TABLE,
    topic: str = REPORT_TOPIC,
    split_by: str | None = None,
) -> None:
    """Publish every row of a table (the report table by default) to a topic."""
    exports.export_table(database, broker, table, topic, split_by)


def tail(
    spark: SparkSession,
    broker: Broker,
    topic: str = REPORT_TOPIC,
    wait: float | None = None,
) -> None:
    """Print a topic from the earliest offset until it is drained or the wait time elapses."""
    interval = "1 second" if wait else None
    stop_after(
        console.tail_topic(
            broker, create_workspace(spark, "tail"), topic, interval=interval
        ),
        wait,
    )


def run_all(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    database: Database,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = REPORT_TABLE,
    report_topic: str = REPORT_TOPIC,
    max_files: int = 1,
    timeout: float | None = None,
) -> None:
    """Run ingest, load-report, export-report and tail in sequence, each to completion."""
    end_to_end.run_all_stages(
        spark,
        folder,
        broker,
        database,
        checkpoint,
        topic=topic,
        table=table,
        report_topic=report_topic,
        max_files=max_files,
        timeout=timeout,
    )


def ingest_checked(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    output: str,
    checkpoint: str,
    check: str = "headers",
    topic: str = OBSERVATION_TOPIC,
    max_files: int = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest CSV files, quarantining either malformed lines or files with an invalid header."""
    if check == "lines":
        job = ingests.ingest_strictly
        audit_store = AppendTable(spark, output)
    else:
        job = ingests.ingest_checking_headers
        audit_store = ingests.HeaderAudit(spark, output)
    return job(
        spark, folder, broker, audit_store, checkpoint, topic, max_files, interval
    )


def convert_by_header(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    max_files: int = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Convert CSV files with schema drift into one typed table."""
    return ingests.convert_by_header(
        spark, folder, output, checkpoint, max_files, interval
    )


def backfill(spark: SparkSession, observations: str, output: str) -> None:
    """Merge observations into the report folder, rewriting only the affected months."""
    report_store = report_stores.open_monthly_report(spark, output)
    report_stores.backfill(spark.read.parquet(observations), report_store)


def export_report_changes(
    spark: SparkSession,
    snapshot: str,
    broker: Broker,
    checkpoint: str,
    topic: str = REPORT_TOPIC,
) -> None:
    """Build the report from a snapshot and publish the rows changed since the last export."""
    report_df = rate_report(spark.read.parquet(snapshot), keep=ROW_KEY)
    exports.IncrementalExport(spark, checkpoint).export(report_df, broker, topic)


def store_report_documents(spark: SparkSession, observations: str, output: str) -> None:
    """Store the report as one nested document per location and month, replacing earlier ones."""
    report_stores.store_report_documents(spark.read.parquet(observations), output)
