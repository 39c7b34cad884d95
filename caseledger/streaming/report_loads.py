"""Load the report table from the observation topic."""

import logging
import math
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from caseledger import schemas
from caseledger.defaults import OBSERVATION_TOPIC, REPORT_CUTOFF, REPORT_TABLE
from caseledger.operators.message_repair import repair_observations
from caseledger.operators.messages import (
    POSITION_COLUMNS,
    PRECEDENCE_COLUMNS,
    QUARANTINE_OUTCOMES,
    restore_original_precedence,
    classify_observations,
    decode_observations,
    encode_json,
)
from caseledger.operators.report import rate_report
from caseledger.schemas import (
    DATE,
    MESSAGE,
    REPORT,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.database import Database, ColumnRanges
from caseledger.sources.tables import AppendTable, KeyedTable
from caseledger.sources.topics import Broker, TopicSource
from caseledger.streaming.control import cached, write_batches, write_topics

logger = logging.getLogger(__name__)

_MAX_APPEND_ATTEMPTS = 3
_READ_BACK_PARTITIONS = 16


def _build_report(
    messages: DataFrame, cutoff: date, keep: Sequence[str] = ()
) -> DataFrame:
    return rate_report(
        decode_observations(messages, schemas.ROW_FIELDS, keep), cutoff, keep
    )


def load_report(
    source: TopicSource,
    database: Database,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = REPORT_TABLE,
    cutoff: date = REPORT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one report row per message to a table, creating the table if it does not exist.

    Delivery is at-least-once: a rerun adds nothing, but a mid-batch failure can duplicate rows.
    See :func:`load_report_exactly_once`.
    """
    report = _build_report(source.subscribe(topic), cutoff)
    database.create(table, report.schema)
    return write_batches(
        report, lambda batch, _: database.append(batch, table), checkpoint, interval
    )


def load_report_exactly_once(
    source: TopicSource,
    database: Database,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    table: str = REPORT_TABLE,
    cutoff: date = REPORT_CUTOFF,
    on_written: Callable[[str], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the report like :func:`load_report`, but with exactly-once semantics.

    Rows include their message's partition and offset, on which the table has a unique index, and
    each batch inserts only missing rows. ``on_written`` is called with each batch's token after its
    rows are written and before the stream commits its checkpoint.
    """
    report = _build_report(source.subscribe(topic), cutoff, keep=POSITION_COLUMNS)
    database.create(table, report.schema, unique=POSITION_COLUMNS)

    def write_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            _append_missing(batch, database, table)
        if on_written is not None:
            on_written(token)

    return write_batches(report, write_batch, checkpoint, interval)


def _append_missing(batch: DataFrame, database: Database, table: str) -> None:
    """Append rows not already in the table, reading back only the batch's offset ranges."""
    if not (offset_ranges := compute_offset_ranges(batch)):
        return
    for attempt in range(1, _MAX_APPEND_ATTEMPTS + 1):
        existing_keys = database.read_spans(table, offset_ranges).select(
            *POSITION_COLUMNS
        )
        try:
            database.append(
                batch.join(existing_keys, list(POSITION_COLUMNS), "left_anti"), table
            )
            return
        except Py4JJavaError:
            # A task that committed just before its executor was lost is retried and violates the
            # unique index. The next attempt's anti join excludes the rows it committed.
            if attempt == _MAX_APPEND_ATTEMPTS:
                raise
            logger.warning(
                "appending to %s failed; retrying the rows still missing", table
            )


def compute_offset_ranges(
    batch: DataFrame, num_splits: int = _READ_BACK_PARTITIONS
) -> list[ColumnRanges]:
    """Return the batch's offset ranges, splitting each partition in proportion to its row count."""
    aggregations = [F.min("offset_no"), F.max("offset_no"), count("*")]
    partition_stats = batch.groupBy("partition_no").agg(*aggregations).collect()
    total_rows = sum(row_count for *_, row_count in partition_stats)
    offset_ranges = []
    for partition_no, min_offset, max_offset, row_count in partition_stats:
        step = (max_offset - min_offset) // math.ceil(
            num_splits * row_count / total_rows
        ) + 1
        offset_ranges += [
            {
                "partition_no": (partition_no, partition_no),
                "offset_no": (start, min(start + step - 1, max_offset)),
            }
            for start in range(min_offset, max_offset + 1, step)
        ]
    return offset_ranges


class LoadOutcomeTables:
    """Report, pre-cutoff and quarantine tables. Each message goes to one, with its ``outcome``."""

    def __init__(self, spark: SparkSession, path: str):
        common_fields = {
            **get_field_types(MESSAGE, POSITION_COLUMNS),
            "outcome": STRING,
        }
        self.report = AppendTable(
            spark,
            f"{path}/report",
            build_schema(**common_fields, **get_field_types(REPORT)),
        )
        self.too_early = AppendTable(
            spark, f"{path}/too_early", build_schema(**common_fields, date=DATE)
        )
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            build_schema(**get_field_types(MESSAGE), outcome=STRING),
        )

    def outcomes(self) -> DataFrame:
        """Return each message's position, outcome and date (null for quarantined messages)."""
        columns = [*POSITION_COLUMNS, "outcome", "date"]
        quarantined = self.quarantine.read().select(*POSITION_COLUMNS, "outcome")
        parsed = (
            self.report.read()
            .select(columns)
            .union(self.too_early.read().select(columns))
        )
        return parsed.unionByName(quarantined, allowMissingColumns=True)


def load_report_with_quarantine(
    source: TopicSource,
    tables: LoadOutcomeTables,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    cutoff: date = REPORT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the report and quarantine malformed messages with their raw bytes."""

    def write_batch(batch: DataFrame, token: str) -> None:
        outcome = col("outcome")
        with cached(batch):
            tables.report.append(
                rate_report(batch, cutoff, keep=[*POSITION_COLUMNS, "outcome"]), token
            )
            tables.too_early.append(batch.filter(outcome == "before_cutoff"), token)
            tables.quarantine.append(
                batch.filter(outcome.isin(*QUARANTINE_OUTCOMES)), token
            )

    classified = classify_observations(source.subscribe(topic), cutoff)
    quarantined_value = when(col("outcome").isin(*QUARANTINE_OUTCOMES), col("value"))
    return write_batches(
        classified.withColumn("value", quarantined_value),
        write_batch,
        checkpoint,
        interval,
    )


def recover_quarantined(
    tables: LoadOutcomeTables,
    broker: Broker,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Repair quarantined observations where possible and republish them as valid messages.

    Headers record the repairs applied and the original send time and position, so each message
    keeps its original precedence. The quarantine table is not modified.
    """
    repaired = repair_observations(tables.quarantine.follow())
    lineage_headers = {
        name: col(name) for name in (*PRECEDENCE_COLUMNS, "item_no", "repairs")
    }
    messages = encode_json(
        repaired, topic, value=schemas.OBSERVATION_FIELDS, headers=lineage_headers
    )
    return write_topics(messages, broker, checkpoint, interval)


def current_report(spark: SparkSession, path: str) -> KeyedTable:
    """Return the report table that keeps the most recently sent row per location and date."""
    schema = build_schema(
        **get_field_types(REPORT), **get_field_types(MESSAGE, PRECEDENCE_COLUMNS)
    )
    return KeyedTable(
        spark, path, schema, keys=["location", "date"], order=PRECEDENCE_COLUMNS
    )


def upsert_report(
    source: TopicSource,
    table: KeyedTable,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    cutoff: date = REPORT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into a :func:`current_report` table so that revisions replace earlier figures."""
    messages = restore_original_precedence(source.subscribe(topic))
    report = _build_report(messages, cutoff, keep=PRECEDENCE_COLUMNS).dropna(
        subset="location"
    )
    return write_batches(report, table.merge, checkpoint, interval)
