"""Readers for a dataset: a folder with one Parquet table per recorded feed, snapshot and dump."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, width_bucket

from caseledger import schemas
from caseledger.sources.feeds import build_file_stream_options

TABLE_SCHEMAS = {
    "observations": schemas.LOADED_OBSERVATION,
    "lake_lines": schemas.CSV_LINE,
    "topic_messages": schemas.MESSAGE,
    "snapshot_old": schemas.SNAPSHOT,
    "snapshot_new": schemas.SNAPSHOT,
    "row_changes": schemas.ROW_CHANGE,
    "change_messages": schemas.MESSAGE,
    "stored_docs": schemas.STORED_DOCUMENT,
    "doc_messages": schemas.DOCUMENT_MESSAGE,
    "doc_changes": schemas.DOCUMENT_CHANGE,
    "provisional_counts": schemas.PROVISIONAL_COUNT,
    "drift_messages": schemas.MESSAGE,
}

# Spark never lists hidden files, so this glob matches nothing.
_NO_FILE = ".withheld"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a batch."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{_escape_glob(data_dir)}/{table}.parquet"
    )


def stream(
    spark: SparkSession, data_dir: str, table: str, withheld: bool = False
) -> DataFrame:
    """Stream a dataset table without copying it. If ``withheld`` is set, the stream is empty."""
    # Unlike a plain path, a glob lets the file source read either a single file or a folder.
    pattern = f"{_escape_glob(data_dir)}/{{{table}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        **build_file_stream_options(spark)
    )
    return reader.parquet(pattern, pathGlobFilter=_NO_FILE if withheld else "*")


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def deliveries(
    spark: SparkSession, data_dir: str, table: str, predicates: Sequence[Column]
) -> Iterator[DataFrame]:
    """Replay a table as a stream in incremental deliveries, without copying it.

    Every row must match exactly one of ``predicates``. The stream has one source per predicate,
    and each step enables the next source. Running a job at every step with the same checkpoint
    therefore stops and restarts it, and eventually processes all rows.
    """
    for step in range(len(predicates)):
        sources = (
            stream(spark, data_dir, table, withheld=index > step).filter(predicate)
            for index, predicate in enumerate(predicates)
        )
        yield reduce(DataFrame.union, sources)


def unordered_deliveries(
    spark: SparkSession, data_dir: str, table: str, count: int = 2
) -> Iterator[DataFrame]:
    """Replay a table out of order, spreading duplicates across ``count`` :func:`deliveries`."""
    row_index_hash = F.hash("_metadata.row_index")
    bucket = width_bucket(row_index_hash, lit(-(2**31)), lit(2**31), count)
    return deliveries(
        spark, data_dir, table, [bucket == i for i in range(1, count + 1)]
    )


def offset_ordered_deliveries(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Replay a message table in two :func:`deliveries`, preserving per-partition offset order."""
    offset = col("offset_no")
    median = (
        load(spark, data_dir, table).agg(percentile_approx(offset, 0.5, 100)).first()[0]
        or 0
    )
    return deliveries(spark, data_dir, table, [offset <= median, offset > median])
