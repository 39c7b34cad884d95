"""Copy messages between topics, preserving their keys and values."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import OBSERVATION_TOPIC
from caseledger.operators.changes import deduplicate
from caseledger.operators.messages import PRECEDENCE_COLUMNS, encode_headers
from caseledger.operators.skew import adaptive_lookup
from caseledger.operators.topic_audits import offsets_for_time
from caseledger.schemas import INT, LONG, build_schema
from caseledger.sources.tables import KeyedTable
from caseledger.sources.topics import Broker, TopicSource
from caseledger.streaming.control import write_batches, write_topics

REPLAY_HEADERS = (*PRECEDENCE_COLUMNS, "start_offset")


def _route_to_topic(
    messages: DataFrame, topic: str, header_columns: tuple[str, ...]
) -> DataFrame:
    headers = encode_headers({name: col(name) for name in header_columns})
    return messages.select(lit(topic).alias("topic"), "key", "value", headers)


def replay_from_time(
    source: TopicSource,
    history: DataFrame,
    start_time: datetime,
    broker: Broker,
    target_topic: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Replay each partition to ``target_topic`` from its first message at or after ``start_time``.

    ``history`` is a batch read of the topic. The starting offsets resolved from it are stored with
    the checkpoint and reused on restart. Headers record the origin of each replayed message.
    """
    schema = build_schema(partition_no=INT, start_offset=LONG)
    start_offsets = KeyedTable(
        history.sparkSession,
        f"{checkpoint}/starts",
        schema,
        ["partition_no"],
        ["start_offset"],
    )
    start_offsets.initialize(offsets_for_time(history, start_time))

    def replay_batch(batch: DataFrame, token: str) -> None:
        joined = adaptive_lookup(
            batch, start_offsets.read(), ["partition_no"], spread_by="offset_no"
        )
        replay_messages = joined.filter(col("offset_no") >= col("start_offset"))
        broker.publish(
            _route_to_topic(replay_messages, target_topic, REPLAY_HEADERS), token
        )

    return write_batches(
        source.subscribe(topic), replay_batch, f"{checkpoint}/log", interval
    )


def dedupe_topic(
    source: TopicSource,
    broker: Broker,
    target_topic: str,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Copy each distinct non-null value to ``target_topic`` once, however late duplicates arrive.

    The state store holds SHA-256 digests rather than the full values.
    """
    messages = source.subscribe(topic).filter(col("value").isNotNull())
    hashed = messages.withColumn("digest", unhex(sha2("value", 256)))
    deduplicated = deduplicate(hashed, ["digest"])
    return write_topics(
        _route_to_topic(deduplicated, target_topic, PRECEDENCE_COLUMNS),
        broker,
        checkpoint,
        interval,
    )
