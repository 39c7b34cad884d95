"""Plans that compute, load, merge and export the rate report."""

from collections.abc import Callable
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseledger.defaults import OBSERVATION_TOPIC, REPORT_TABLE, REPORT_TOPIC
from caseledger.functions.dates import timestamp_literal
from caseledger.jobs import exports, report_stores
from caseledger.operators import report
from caseledger.operators.changes import ROW_KEY
from caseledger.operators.messages import (
    POSITION_COLUMNS,
    decode_json,
    inspect_messages,
    decode_headers,
)
from caseledger.plans.sandbox import Sandbox
from caseledger.schemas import (
    INT,
    MESSAGE,
    OBSERVATION,
    REPORT,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.dataset import (
    load,
    offset_ordered_deliveries,
    stream,
    unordered_deliveries,
)
from caseledger.sources.tables import REVISION
from caseledger.sources.topics import RecordedTopics
from caseledger.streaming import report_loads
from caseledger.streaming.control import await_termination

_DRILL_FAILURE = "recovery drill: deliberate failure"


def rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality, vaccination and age-cohort rates for each observation since the cutoff."""
    return report.rate_report(load(spark, data_dir, "observations"))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the living population and the three cohort sizes used for each report row."""
    return report.cohort_sizes(load(spark, data_dir, "observations"))


def load_report_from_topic(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Load the observation topic into the database report table and return that table."""
    sandbox = Sandbox(spark, "load-report")
    database = sandbox.database(jdbc_url)
    source = RecordedTopics(stream(spark, data_dir, "topic_messages"))
    await_termination(report_loads.load_report(source, database, sandbox.checkpoint))
    return database.read(REPORT_TABLE, split_by="date")


def _inject_failure(token: str) -> None:
    raise RuntimeError(f"{_DRILL_FAILURE} after batch {token}")


def load_report_exactly_once(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Load the report across an injected failure, a restart and a rerun, and return the table.

    To exercise exactly-once recovery, the first run fails after writing its batch but before
    recording the commit. The remaining messages arrive while the job is down.
    """
    sandbox = Sandbox(spark, "exactly-once")
    database = sandbox.database(jdbc_url)

    def run_load(
        messages: DataFrame, on_written: Callable[[str], None] | None = None
    ) -> None:
        job_args = (RecordedTopics(messages), database, sandbox.checkpoint)
        await_termination(
            report_loads.load_report_exactly_once(*job_args, on_written=on_written)
        )

    deliveries = offset_ordered_deliveries(spark, data_dir, "topic_messages")
    messages = next(deliveries)
    try:
        run_load(messages, on_written=_inject_failure)
    except StreamingQueryException as exc:
        if _DRILL_FAILURE not in str(exc):
            raise
    for messages in deliveries:
        run_load(messages)
    run_load(messages)
    return database.read(REPORT_TABLE, split_by="date")


def load_report_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the report across a restart and return the load outcome of each message."""
    sandbox = Sandbox(spark, "load-quarantine")
    tables = report_loads.LoadOutcomeTables(spark, sandbox.output)
    for messages in unordered_deliveries(spark, data_dir, "topic_messages"):
        source = RecordedTopics(messages)
        await_termination(
            report_loads.load_report_with_quarantine(source, tables, sandbox.checkpoint)
        )
    return tables.outcomes()


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish messages quarantined by the load, and return the recovered ones."""
    sandbox = Sandbox(spark, "recover")
    tables = report_loads.LoadOutcomeTables(spark, sandbox.output)
    source = RecordedTopics(stream(spark, data_dir, "topic_messages"))
    await_termination(
        report_loads.load_report_with_quarantine(
            source, tables, f"{sandbox.checkpoint}/load"
        )
    )
    await_termination(
        report_loads.recover_quarantined(
            tables, sandbox.broker, f"{sandbox.checkpoint}/recover"
        )
    )
    header_schema = build_schema(
        **get_field_types(MESSAGE, POSITION_COLUMNS), item_no=INT, repairs=STRING
    )
    return decode_json(
        sandbox.broker.read(OBSERVATION_TOPIC),
        OBSERVATION,
        decode_headers(header_schema),
    )


def upsert_report_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one report row per (location, date), using the latest message for each key."""
    sandbox = Sandbox(spark, "upsert-report")
    table = report_loads.current_report(spark, sandbox.output)
    for messages in unordered_deliveries(spark, data_dir, "topic_messages"):
        await_termination(
            report_loads.upsert_report(
                RecordedTopics(messages), table, sandbox.checkpoint
            )
        )
    return table.read().drop(*POSITION_COLUMNS)


def backfill_report_months(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2021, 7, 15)
) -> DataFrame:
    """Write earlier loads to monthly partitions, merge later loads, and flag rewritten months."""
    monthly_report = report_stores.open_monthly_report(
        spark, Sandbox(spark, "backfill").output
    )
    observations = load(spark, data_dir, "observations")
    is_first_load = col("loaded_at") < timestamp_literal(second_load_from)
    report_stores.backfill(observations.filter(is_first_load), monthly_report)
    second_revision = report_stores.backfill(
        observations.filter(~is_first_load), monthly_report
    )
    return (
        monthly_report.read()
        .withColumn("month_rewritten", col(REVISION) == second_revision)
        .drop(REVISION)
    )


def export_report_to_topic(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Populate the database report table, export it to a topic, and return the decoded messages."""
    sandbox = Sandbox(spark, "export-report")
    database = sandbox.database(jdbc_url)
    database.append(rate_report(spark, data_dir), REPORT_TABLE)
    exports.export_table(database, sandbox.broker)
    return inspect_messages(sandbox.broker.read(REPORT_TOPIC), REPORT)


def export_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the change events between the old and new snapshots' reports."""
    sandbox = Sandbox(spark, "export-changes")
    old_report, new_report = (
        report.rate_report(load(spark, data_dir, snapshot), keep=ROW_KEY)
        for snapshot in ("snapshot_old", "snapshot_new")
    )
    exporter = exports.IncrementalExport(spark, sandbox.output)
    exporter.assume_exported(old_report)
    exporter.export(new_report, sandbox.broker)
    return decode_json(sandbox.broker.read(REPORT_TOPIC), exports.REPORT_CHANGE_SCHEMA)
