"""Topics of keyed messages, backed by Kafka or a shared folder.

Messages are read with the columns of :data:`caseledger.schemas.MESSAGE` and a map of string
``headers``. They are published from the columns ``topic``, ``key``, ``value`` and ``headers``.
If a batch also has an ``order`` column, each key's messages are assigned offsets in that order.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    element_at,
    lit,
    map_entries,
    map_from_arrays,
    transform,
    unix_millis,
)
from pyspark.sql.types import MapType
from pyspark.sql.streaming import DataStreamReader

from caseledger.files import Folder, HighWaterMark
from caseledger.functions.dates import from_epoch_millis, utc_now
from caseledger.schemas import (
    MESSAGE,
    MESSAGE_ORDER,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.feeds import build_file_stream_options

NUM_PARTITIONS = 16

# Topics that do not match are stored in a folder named "~" plus the hex-encoded topic name.
_SAFE_TOPIC_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"
_STORED_MESSAGE = build_schema(
    **get_field_types(MESSAGE), headers=MapType(STRING, STRING)
)

# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


class TopicSource(Protocol):
    """Interface for subscribing to topics."""

    def subscribe(self, topic: str) -> DataFrame:
        """Stream a topic from its earliest offset."""


class Broker(TopicSource, Protocol):
    """Interface for reading from and publishing to topics."""

    def read(self, topic: str) -> DataFrame:
        """Read the messages currently in a topic as a batch."""

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Publish each message to its ``topic``. ``token`` identifies the batch across retries."""


def subscribe_all(source: TopicSource, topics: Sequence[str]) -> DataFrame:
    """Subscribe to several topics and union them into one stream."""
    return reduce(DataFrame.union, map(source.subscribe, topics))


@dataclass(frozen=True)
class RecordedTopics:
    """A topic source backed by a stream of recorded messages from several topics."""

    messages: DataFrame

    def subscribe(self, topic: str) -> DataFrame:
        return self.messages.filter(col("topic") == topic)


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Spark's Kafka connector, with at-least-once publishing.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger``, or
    ``minPartitions`` to read a hot partition with several tasks.
    """

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict)

    def subscribe(self, topic: str) -> DataFrame:
        return self._load(self.spark.readStream, topic)

    def read(self, topic: str) -> DataFrame:
        return self._load(self.spark.read, topic)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        writer = to_kafka_records(messages_df).write.format("kafka").mode("append")
        writer.options(
            **{"kafka.bootstrap.servers": self.servers, **self.options}
        ).save()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topic: str
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        return from_kafka_records(reader.format("kafka").options(**options).load())


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to messages, keeping the last value of duplicate headers."""
    header_keys = array_distinct("headers.key")
    header_values = transform(
        header_keys,
        lambda key: element_at(F.filter("headers", lambda h: h["key"] == key), -1)[
            "value"
        ],
    )
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        from_epoch_millis(unix_millis("timestamp")).alias("sent_at"),
        "key",
        "value",
        map_from_arrays(header_keys, header_values.cast("array<string>")).alias(
            "headers"
        ),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records.

    Kafka only guarantees order per producer, so a key's ordered messages are sent by a single task.
    """
    if MESSAGE_ORDER in messages_df.columns:
        messages_df = messages_df.repartition("topic", "key").sortWithinPartitions(
            MESSAGE_ORDER
        )
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return messages_df.select("topic", "key", "value", headers.alias("headers"))


class FolderBroker:
    """A broker backed by Parquet on shared storage, for deployments and tests without Kafka.

    Publishing is idempotent per token, and a key always hashes to the same one of ``partitions``
    partitions. Offsets are not contiguous. They follow row order within a batch and increase
    across batches as long as a topic has one producer at a time. ``max_bytes`` limits the size of
    a subscriber's micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = NUM_PARTITIONS,
        max_bytes: int | None = None,
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self._partitions = partitions
        self._max_bytes = max_bytes

    def topics(self) -> list[str]:
        """List all topic names."""
        return sorted(map(_folder_to_topic, self._root.names()))

    def subscribe(self, topic: str) -> DataFrame:
        return self._load(self.spark.readStream, topic)

    def read(self, topic: str) -> DataFrame:
        return self._load(self.spark.read, topic)

    def publish(self, messages_df: DataFrame, token: str | None = None) -> None:
        token = token or uuid.uuid4().hex
        base_offset = max(
            (self._free_offset(name).read() or 0 for name in self._root.names()),
            default=0,
        )
        if MESSAGE_ORDER in messages_df.columns:
            # A global sort gives per-key ordering without sending a hot key to a single task.
            messages_df = messages_df.orderBy(MESSAGE_ORDER)
        records_df = messages_df.selectExpr(
            rf"if(topic RLIKE r'\A{_SAFE_TOPIC_PATTERN}\z', topic, '~' || hex(topic)) AS folder",
            f"pmod(nvl2(key, hash(key), spark_partition_id()), {self._partitions}) AS partition_no",
            f"monotonically_increasing_id() + {base_offset} AS offset_no",
            "key",
            "value",
            "headers",
        ).withColumn("sent_at", utc_now())

        def reserve_offsets(folder: str, files: Folder) -> None:
            # Spark names output files "part-<task index>-...".
            num_tasks = max(int(name.split("-")[1]) for name in files.names()) + 1
            self._free_offset(folder).raise_to(base_offset + num_tasks * _ROWS_PER_TASK)

        self._root.commit_parts(
            records_df, "folder", lambda name: f"{name}/{token}", reserve_offsets
        )

    def _free_offset(self, folder: str) -> HighWaterMark:
        return HighWaterMark(self._root / f"{folder}/_free_offset")

    def _load(
        self, reader: DataFrameReader | DataStreamReader, topic: str
    ) -> DataFrame:
        folder = (self._root / _topic_to_folder(topic)).create()
        options = build_file_stream_options(self.spark, max_bytes=self._max_bytes)
        stored_df = (
            reader.schema(_STORED_MESSAGE).options(**options).parquet(folder.path)
        )
        return stored_df.withColumn("topic", lit(topic))


def _topic_to_folder(topic: str) -> str:
    return (
        topic
        if re.fullmatch(_SAFE_TOPIC_PATTERN, topic)
        else f"~{topic.encode().hex().upper()}"
    )


def _folder_to_topic(folder: str) -> str:
    return bytes.fromhex(folder[1:]).decode() if folder.startswith("~") else folder
