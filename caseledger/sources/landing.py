"""The landing folder, where CSV files of daily observations arrive.

All jobs read it through :func:`read_lines` so that lines are split consistently.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    first,
    floor,
    left,
    length,
    min_by,
    monotonically_increasing_id,
    when,
)

from caseledger.functions.csv_text import is_blank
from caseledger.operators.skew import adaptive_lookup
from caseledger.session import read_with_defaults
from caseledger.sources.feeds import build_file_stream_options

MAX_LINES_PER_FILE = 100_000

_SOURCE_SETTINGS = {
    # Acts as the minimum split size. With the 4 MB default, a file with thousands of lines runs
    # on a single core, as does the whole micro-batch when reading one file per trigger.
    "spark.sql.files.openCostInBytes": "512k",
    # Every batch lists the file source log. By default, compacted entries are retained for ten
    # minutes, which makes batches progressively slower while processing a backlog.
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0",
}


def read_lines(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    settings: dict[str, str] | None = None,
) -> DataFrame:
    """Stream raw lines from the files under a folder, up to ``max_files`` files per micro-batch.

    Lines end with LF or CRLF; other carriage returns are preserved. ``settings`` apply only to
    this source and do not override values set on the session.
    """
    options = build_file_stream_options(spark, max_files)
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )

    def read(session: SparkSession) -> DataFrame:
        text_df = session.readStream.options(**options).text(folder, lineSep="\n")
        return text_df.select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split_start"),
            line_without_cr.alias("line"),
        )

    return read_with_defaults(spark, _SOURCE_SETTINGS | (settings or {}), read)


def skip_headers(batch_df: DataFrame, max_files: int | None) -> DataFrame:
    """Drop blank lines and each file's first non-blank line from a :func:`read_lines` batch."""
    position_expr = (
        "struct(split_start, monotonically_increasing_id() AS row_no) AS place"
    )
    non_blank_df = batch_df.selectExpr("*", position_expr).filter(
        ~is_blank(col("line"))
    )
    # Fast path for a single file: if the header is in the first split, read only up to it.
    if max_files == 1 and (header := non_blank_df.filter("split_start = 0").first()):
        return non_blank_df.filter(f"place.row_no != {header.place.row_no}")
    headers_df = non_blank_df.groupBy("file_id").agg(
        F.min("place").alias("header_place")
    )
    return adaptive_lookup(non_blank_df, headers_df, ["file_id"], "place").filter(
        "place > header_place"
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Number a :func:`read_lines` batch, returning ``file_id`` (the path), ``line_no``, ``line``.

    Lines are numbered within each split and offset by the line counts of preceding splits, so no
    task has to read a whole file. A micro-batch's splits are fixed, so numbering is deterministic.
    """
    split_keys = ["file_id", "split_start"]
    indexed_df = batch_df.withColumn("row_no", monotonically_increasing_id())
    split_stats_df = indexed_df.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("row_no").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    joined_df = adaptive_lookup(indexed_df, offsets_df, split_keys, spread_by="row_no")
    return joined_df.select(
        "file_id", (col("row_no") + col("shift")).alias("line_no"), "line"
    )


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_file: int = MAX_LINES_PER_FILE
) -> None:
    """Rebuild CSV files from recorded lines and append them to a landing folder.

    Each file is written under ``file_id=<id>``. To parallelize writes of large files, a new chunk
    starts every ``lines_per_file`` line numbers, each with a copy of the file's header.
    """
    chunk_keys = ["file_id", "piece"]
    chunked_df = lines_df.withColumn("piece", floor(col("line_no") / lines_per_file))
    first_lines_df = (
        chunked_df.filter(~is_blank(col("line")))
        .groupBy(chunk_keys)
        .agg(min_by("line", "line_no").alias("line"))
    )
    file_window = Window.partitionBy("file_id").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    headers_df = first_lines_df.withColumn(
        "line", first("line").over(preceding_window)
    ).dropna(subset="line")
    (
        chunked_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*chunk_keys)
        .sortWithinPartitions(*chunk_keys, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*chunk_keys)
        .mode("append")
        .text(folder)
    )
