"""Ingest CSV files from the landing folder into the observation topic or a typed table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import OBSERVATION_TOPIC
from caseledger.files import Folder
from caseledger.functions.csv_text import parse_line
from caseledger.operators import csv_lines
from caseledger.operators.messages import json_message
from caseledger.operators.skew import adaptive_lookup
from caseledger.schemas import (
    BOOLEAN,
    INT,
    LONG,
    OBSERVATION,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources import landing
from caseledger.sources.tables import AppendTable
from caseledger.sources.topics import Broker
from caseledger.streaming.control import cached, checkpoint_settings, write_batches

SOURCE_FILE_HEADER = "source_file"


def ingest(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    max_files: int | None = 1,
    headers: dict[str, Column] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish every data line of every new file as one keyless JSON message.

    Fields are mapped by position and malformed values become null. Each micro-batch reads up to
    ``max_files`` files; increase it to catch up on a backlog of small files.
    """
    message_columns = _line_message(topic, headers or {})

    def publish_batch(batch: DataFrame, token: str) -> None:
        broker.publish(
            landing.skip_headers(batch, max_files).select(message_columns), token
        )

    raw_lines = landing.read_lines(
        spark, folder, max_files, checkpoint_settings(spark, checkpoint)
    )
    return write_batches(raw_lines, publish_batch, checkpoint, interval)


def _for_each_numbered_batch(
    raw_lines: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch's numbered lines, reading the files only once."""

    def number_and_write(batch: DataFrame, token: str) -> None:
        with cached(batch):
            write_batch(landing.number_lines(batch), token)

    return write_batches(raw_lines, number_and_write, checkpoint, interval)


def _line_message(topic: str, headers: dict[str, Column]) -> list[Column]:
    return json_message(topic, None, parse_line(col("line"), OBSERVATION), headers)


def _line_messages(lines: DataFrame, topic: str) -> DataFrame:
    return lines.select(_line_message(topic, {SOURCE_FILE_HEADER: col("file_id")}))


class HeaderAudit:
    """Audit tables for header validation: one result per file, and the lines of rejected files."""

    def __init__(self, spark: SparkSession, path: str):
        result_schema = build_schema(
            file_id=STRING,
            header_fields=INT,
            first_mismatch=INT,
            accepted=BOOLEAN,
            data_lines=LONG,
        )
        line_schema = build_schema(file_id=STRING, line_no=LONG, line=STRING)
        self.verdicts = AppendTable(spark, f"{path}/verdicts", result_schema)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", line_schema)


def ingest_checking_headers(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    audit: HeaderAudit,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish only files whose header lists the expected fields in order; quarantine the rest.

    Fields are mapped by position, so an added or moved column would silently shift values.
    """

    def validate_and_publish(lines: DataFrame, token: str) -> None:
        with cached(csv_lines.check_headers(lines)) as header_results:
            accepted = header_results.filter("accepted").select("file_id", "header_no")
            rejected = header_results.filter(~col("accepted")).select("file_id")
            broker.publish(
                _line_messages(csv_lines.data_lines(lines, accepted), topic), token
            )
            audit.quarantine.append(
                adaptive_lookup(lines, rejected, ["file_id"], "line_no"), token
            )
            audit.verdicts.append(header_results, token)

    raw_lines = landing.read_lines(
        spark, folder, max_files, checkpoint_settings(spark, checkpoint)
    )
    return _for_each_numbered_batch(
        raw_lines, validate_and_publish, checkpoint, interval
    )


def publish_valid_lines(
    lines: DataFrame,
    broker: Broker,
    quarantine: AppendTable,
    token: str,
    topic: str = OBSERVATION_TOPIC,
) -> None:
    """Publish valid data lines to the topic and quarantine the rest with a rejection reason."""
    is_valid = col("reason").isNull()
    with cached(csv_lines.validate_lines(lines)) as validated:
        broker.publish(_line_messages(validated.filter(is_valid), topic), token)
        quarantine.append(validated.filter(~is_valid), token)


def ingest_strictly(
    spark: SparkSession,
    folder: str,
    broker: Broker,
    quarantine: AppendTable,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run :func:`publish_valid_lines` on every new file."""

    def validate_and_publish(lines: DataFrame, token: str) -> None:
        publish_valid_lines(lines, broker, quarantine, token, topic)

    raw_lines = landing.read_lines(
        spark, folder, max_files, checkpoint_settings(spark, checkpoint)
    )
    return _for_each_numbered_batch(
        raw_lines, validate_and_publish, checkpoint, interval
    )


def convert_by_header(
    spark: SparkSession,
    folder: str,
    table_folder: str,
    checkpoint: str,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse each new file by its own header and append it to a typed table partitioned by year."""
    table = Folder(spark, table_folder).create()

    def convert_batch(lines: DataFrame, token: str) -> None:
        parsed = csv_lines.parse_by_header(lines).withColumn("year", F.year("date"))
        table.commit_parts(parsed, "year", lambda year: f"year={year}/batch={token}")

    raw_lines = landing.read_lines(
        spark, folder, max_files, checkpoint_settings(spark, checkpoint)
    )
    return _for_each_numbered_batch(raw_lines, convert_batch, checkpoint, interval)


def converted_table(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the table written by :func:`convert_by_header`."""
    schema = build_schema(
        file_id=STRING, **get_field_types(OBSERVATION), year=INT, batch=STRING
    )
    return spark.read.schema(schema).parquet(table_folder).drop("batch")
