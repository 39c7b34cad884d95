"""End-to-end pipeline: files to topic, topic to table, table to topic, topic to console."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from caseledger.defaults import OBSERVATION_TOPIC, REPORT_TABLE, REPORT_TOPIC
from caseledger.jobs.exports import export_table
from caseledger.sources.database import Database
from caseledger.sources.tables import AppendTable
from caseledger.sources.topics import Broker
from caseledger.streaming.console import tail_topic
from caseledger.streaming.control import await_termination
from caseledger.streaming.ingest import ingest
from caseledger.streaming.report_loads import load_report


def run_all_stages(
    spark: SparkSession,
    input_dir: str,
    broker: Broker,
    database: Database,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = REPORT_TABLE,
    report_topic: str = REPORT_TOPIC,
    max_files: int | None = 1,
    transcript: AppendTable | None = None,
    timeout: float | None = None,
) -> None:
    """Run the stages in order, each processing all available input before the next starts.

    If a stage fails or exceeds ``timeout`` seconds, it raises and the remaining stages do not run.
    On a rerun, ingestion and loading are incremental, but the full table is exported again.
    """
    await_termination(
        ingest(spark, input_dir, broker, f"{checkpoint}/ingest", topic, max_files),
        timeout,
    )
    await_termination(
        load_report(broker, database, f"{checkpoint}/load", topic, table), timeout
    )
    with time_limit(spark, timeout):
        export_table(database, broker, table, report_topic)
    await_termination(
        tail_topic(broker, f"{checkpoint}/tail", report_topic, transcript), timeout
    )


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` if it exceeds ``seconds``."""
    if seconds is None:
        yield
        return
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # The timeout may fire between two jobs, so keep cancelling until the block exits.
        while not finished.wait(1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
        if timed_out.is_set():
            raise TimeoutError(f"the stage did not finish within {seconds} seconds")
