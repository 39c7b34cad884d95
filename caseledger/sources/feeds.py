"""Readers for feeds: folders that receive Parquet files of change events or keyed documents."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.caseledger.maxBytesPerBatch"

# Files moved or synced into a folder keep their modification time. By default, the file source
# silently skips files more than a week older than the newest one. Without recursive lookup, it
# also reads a file repeatedly if its path looks like a glob.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def build_file_stream_options(
    spark: SparkSession, max_files: int | None = None, max_bytes: int | None = None
) -> dict[str, str]:
    """Build the options to stream every file under a folder, with an optional rate limit.

    Micro-batch size is limited by the first of ``max_files``, ``max_bytes`` and the session's
    ``spark.caseledger.maxBytesPerBatch`` that is set. A byte limit always admits at least one file.
    """
    if max_files:
        return _ALL_FILES_OPTIONS | {"maxFilesPerTrigger": str(max_files)}
    if byte_limit := max_bytes or spark.conf.get(BATCH_BYTES_SETTING, None):
        return _ALL_FILES_OPTIONS | {"maxBytesPerTrigger": str(byte_limit)}
    return _ALL_FILES_OPTIONS


def infer_feed_schema(
    spark: SparkSession, folder: str, default: StructType
) -> StructType:
    """Infer a feed's schema from its files, or return ``default`` if it has none yet."""
    try:
        return spark.read.options(**_ALL_FILES_OPTIONS).parquet(folder).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return default


def read_feed_stream(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Stream both existing and new files under a folder."""
    options = build_file_stream_options(spark, max_bytes=max_bytes)
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def read_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the files currently under a folder as a batch."""
    return spark.read.schema(schema).options(**_ALL_FILES_OPTIONS).parquet(folder)
