"""Console sinks for inspecting a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import REPORT_TOPIC
from caseledger.operators.messages import message_text
from caseledger.schemas import STRING, build_schema
from caseledger.sources.tables import AppendTable
from caseledger.sources.topics import TopicSource
from caseledger.streaming.control import write_batches


def write_console(
    stream: DataFrame,
    checkpoint: str,
    num_rows: int = 20,
    transcript: AppendTable | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Print each micro-batch's first rows untruncated; append all rows to ``transcript`` if given.

    Spark's built-in console sink collects the entire batch to the driver just to print a few rows.
    """

    def show_batch(batch: DataFrame, token: str) -> None:
        if transcript is not None:
            transcript.append(batch, token)
        batch.show(num_rows, truncate=False)

    return write_batches(stream, show_batch, checkpoint, interval)


def topic_transcript(spark: SparkSession, path: str) -> AppendTable:
    """Return an append-only table for the messages read by :func:`tail_topic`."""
    return AppendTable(spark, path, build_schema(key=STRING, value=STRING))


def tail_topic(
    source: TopicSource,
    checkpoint: str,
    topic: str = REPORT_TOPIC,
    transcript: AppendTable | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream a topic from the earliest offset and print its keys and values as text."""
    decoded = message_text(source.subscribe(topic), with_key=True)
    return write_console(decoded, checkpoint, transcript=transcript, interval=interval)
