"""Ingest CSV files into topics and tables. The files are restored from the ``lake_lines`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, struct

from caseledger.defaults import OBSERVATION_TOPIC
from caseledger.functions.numbers import zero_if_null
from caseledger.jobs.end_to_end import run_all_stages
from caseledger.operators.messages import decode_json, inspect_messages, decode_headers
from caseledger.operators.skew import with_global_rank
from caseledger.plans.sandbox import Sandbox
from caseledger.schemas import (
    INT,
    OBSERVATION,
    REPORT,
    observation_schema,
    build_schema,
)
from caseledger.sources.dataset import load
from caseledger.sources.landing import restore_files
from caseledger.sources.tables import AppendTable
from caseledger.streaming import ingest as jobs
from caseledger.streaming.console import topic_transcript
from caseledger.streaming.control import await_termination
from caseledger.workspace import materialize


def _write_landing_files(spark: SparkSession, data_dir: str, box: Sandbox) -> str:
    landing_dir = box.path("landing")
    restore_files(load(spark, data_dir, "lake_lines"), landing_dir)
    return landing_dir


def _file_id_from_path(path: Column) -> Column:
    return (
        regexp_extract(path, r"/file_id=(-?\d+)/piece=", 1)
        .cast("long")
        .alias("file_id")
    )


def ingest_csv_to_topic(
    spark: SparkSession, data_dir: str, max_files: int = 1
) -> DataFrame:
    """Stream the CSV files into the observation topic and return the decoded messages."""
    sandbox = Sandbox(spark, "ingest")
    landing_dir = _write_landing_files(spark, data_dir, sandbox)
    await_termination(
        jobs.ingest(
            spark, landing_dir, sandbox.broker, sandbox.checkpoint, max_files=max_files
        )
    )
    return inspect_messages(sandbox.broker.read(OBSERVATION_TOPIC), OBSERVATION)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the older half of the files, restart for the rest, then restart with no new files.

    Returns message counts and date ranges by run and location. The runs share a checkpoint,
    so each line is published in exactly one run.
    """
    sandbox = Sandbox(spark, "ingest-resume")
    landing_dir = sandbox.path("landing")
    lines = load(spark, data_dir, "lake_lines")
    in_first_half = col("file_id") <= lit(_median_file_id(lines))
    for run_no, file_filter in enumerate(
        [in_first_half, ~in_first_half, None], start=1
    ):
        if file_filter is not None:
            restore_files(lines.filter(file_filter), landing_dir)
        run_headers = {"run_no": lit(run_no)}
        await_termination(
            jobs.ingest(
                spark,
                landing_dir,
                sandbox.broker,
                sandbox.checkpoint,
                max_files=None,
                headers=run_headers,
            )
        )
    published = decode_json(
        sandbox.broker.read(OBSERVATION_TOPIC),
        observation_schema(["location", "date"]),
        keep=decode_headers(build_schema(run_no=INT)),
    )
    return published.groupBy("run_no", "location").agg(
        count("*").alias("messages"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _median_file_id(lines: DataFrame) -> int | None:
    """Return the lower median of the distinct file IDs, or None if there are no files."""
    file_ids = materialize(lines.select("file_id").distinct(), "file-ids")
    lower_half = with_global_rank(file_ids, "file_id", "rank").filter(
        col("rank") * 2 <= file_ids.count() + 1
    )
    return lower_half.agg(F.max("file_id")).first()[0]


def ingest_with_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only files with a valid header; return each file's check result and message count."""
    sandbox = Sandbox(spark, "header-check")
    audit = jobs.HeaderAudit(spark, sandbox.output)
    landing_dir = _write_landing_files(spark, data_dir, sandbox)
    await_termination(
        jobs.ingest_checking_headers(
            spark, landing_dir, sandbox.broker, audit, sandbox.checkpoint
        )
    )
    # Every chunk of a large file repeats its header, except blank chunks, which have none.
    header_check_agg = F.max(
        struct("header_fields", "first_mismatch", "accepted")
    ).alias("verdict")
    header_checks = (
        audit.verdicts.read()
        .groupBy(_file_id_from_path(col("file_id")))
        .agg(header_check_agg, F.sum("data_lines").alias("data_lines"))
        .select("file_id", "verdict.*", "data_lines")
    )
    source_file_id = _file_id_from_path(col("headers")[jobs.SOURCE_FILE_HEADER])
    message_counts = (
        sandbox.broker.read(OBSERVATION_TOPIC).groupBy(source_file_id).count()
    )
    published_count = zero_if_null(col("count")).alias("published")
    return header_checks.join(message_counts, "file_id", "left").select(
        *header_checks.columns, published_count
    )


def ingest_with_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lines that match the schema and return quarantined lines with rejection reasons."""
    sandbox = Sandbox(spark, "line-quarantine")
    quarantine = AppendTable(spark, sandbox.output)
    lines = load(spark, data_dir, "lake_lines")
    jobs.publish_valid_lines(lines, sandbox.broker, quarantine, token="recorded")
    return quarantine.read()


def lake_to_table_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert CSV files with schema drift into a single typed table and return it."""
    sandbox = Sandbox(spark, "by-header")
    await_termination(
        jobs.convert_by_header(
            spark,
            _write_landing_files(spark, data_dir, sandbox),
            sandbox.output,
            sandbox.checkpoint,
        )
    )
    table = jobs.converted_table(spark, sandbox.output)
    return table.select(_file_id_from_path(col("file_id")), *OBSERVATION.names)


def csv_to_console_end_to_end(
    spark: SparkSession, data_dir: str, jdbc_url: str | None = None
) -> DataFrame:
    """Run all four pipeline stages on the CSV files and return the final stage's report rows."""
    sandbox = Sandbox(spark, "end-to-end")
    transcript = topic_transcript(spark, sandbox.output)
    landing_dir = _write_landing_files(spark, data_dir, sandbox)
    database = sandbox.database(jdbc_url)
    run_all_stages(
        spark,
        landing_dir,
        sandbox.broker,
        database,
        sandbox.checkpoint,
        max_files=None,
        transcript=transcript,
    )
    return decode_json(transcript.read(), REPORT)
