"""Maintain source table replicas and the report incrementally from a CDC stream.

Deleted rows are kept as tombstones, so an out-of-order change cannot overwrite or restore a row.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caseledger.defaults import REPORT_CUTOFF
from caseledger.operators.changes import ROW_KEY, changes_to_states, snapshot_to_states
from caseledger.operators.report import with_rates
from caseledger.schemas import (
    LONG,
    REPORT,
    ROW_CHANGE,
    ROW_STATE,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import KeyedTable
from caseledger.streaming.control import write_batches


def replica_table(
    spark: SparkSession,
    path: str,
    change_schema: StructType = ROW_CHANGE,
    keys: Sequence[str] = ROW_KEY,
) -> KeyedTable:
    """Return a table of the latest row states for all source tables in a change log."""
    keys = ["source_table", *keys]
    schema = build_schema(
        **get_field_types(change_schema, keys),
        **get_field_types(ROW_STATE),
        **get_field_types(change_schema["after"].dataType)
    )
    return KeyedTable(spark, path, schema, keys, order=["last_seq"])


def maintain_replicas(
    changes: DataFrame,
    snapshots: Mapping[str, DataFrame],
    replicas: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge changes into a :func:`replica_table`, starting each table from its snapshot, if any."""
    initial_states = [
        snapshot_to_states(snapshot).withColumn("source_table", lit(table))
        for table, snapshot in snapshots.items()
    ]
    if initial_states:
        replicas.initialize(reduce(DataFrame.unionByName, initial_states))
    states = changes_to_states(changes, replicas.keys)
    return write_batches(states, replicas.merge, checkpoint, interval)


def report_by_row(spark: SparkSession, path: str) -> KeyedTable:
    """Return the rate report table keyed by source row id."""
    schema = build_schema(
        row_id=LONG, **get_field_types(REPORT), **get_field_types(ROW_STATE)
    )
    return KeyedTable(spark, path, schema, ROW_KEY, order=["last_seq"])


def maintain_report(
    changes: DataFrame,
    snapshot: DataFrame,
    report: KeyedTable,
    checkpoint: str,
    cutoff: date = REPORT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge one source table's changes into a :func:`report_by_row` table.

    A row is soft-deleted if its date is corrected to null or to before ``cutoff``.
    """

    def to_report_states(states: DataFrame) -> DataFrame:
        is_reportable = coalesce(col("date") >= lit(cutoff), lit(False))
        return (
            with_rates(states)
            .withColumn("deleted", ~is_reportable)
            .select(report.schema.names)
        )

    report.initialize(to_report_states(snapshot_to_states(snapshot)))
    return write_batches(
        to_report_states(changes_to_states(changes)), report.merge, checkpoint, interval
    )
