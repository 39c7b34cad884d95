"""Helpers to start streaming queries, write their micro-batches and await termination."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caseledger.files import Folder
from caseledger.session import is_local
from caseledger.sources.topics import Broker
from caseledger.workspace import short_lived

logger = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"

# These jobs accept arbitrarily late data, so state never expires. Use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each task writes to only a few topic or year partitions, so concurrent writers avoid a sort.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# On a mounted disk, the default checkpoint file manager spawns a shell process for every rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_STARTING = threading.Lock()


def write_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch, token)`` for each micro-batch.

    A batch may be replayed with the same token after a failure. Tokens are unique across batches
    and streams, so writers use them as idempotency keys.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "batches cannot be identified while PYSPARK_PIN_THREAD is off"
            )
        start_time = time.monotonic()
        with short_lived():
            write_batch(batch, f"{batch_id:010d}-{query_id}")
        seconds = time.monotonic() - start_time
        logger.info(
            "wrote batch %d of the stream at %s in %.1f s",
            batch_id,
            checkpoint,
            seconds,
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def write_topics(
    messages: DataFrame,
    broker: Broker,
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Publish each message in a stream to the topic named in its ``topic`` column."""
    return write_batches(messages, broker.publish, checkpoint, interval, mode)


def write_folder(
    stream: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", folder)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def await_termination(query: StreamingQuery, timeout: float | None = None) -> None:
    """Wait for a query to terminate, raising if it fails or times out."""
    if not stop_after(query, timeout):
        raise TimeoutError(
            f"stream {query.id} was not drained within {timeout} seconds"
        )


def stop_after(query: StreamingQuery, seconds: float | None) -> bool:
    """Stop a query after at most ``seconds`` and return whether it terminated on its own."""
    try:
        return query.awaitTermination(seconds) is not False
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def checkpoint_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the Spark settings for the checkpoint location's file system."""
    return _MOUNTED_DISK_SETTINGS if Folder(spark, checkpoint).local_path() else {}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _STARTING, _stream_defaults(spark, checkpoint):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = (
        _STATE_SETTINGS | _WRITE_SETTINGS | checkpoint_settings(spark, checkpoint)
    )
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as stack:
        for name, value in defaults.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
                stack.callback(spark.conf.unset, name)
        yield
