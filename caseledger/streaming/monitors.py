"""Streaming queries that monitor the delivery of observations.

No watermarks are set, so late messages are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, every, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import OBSERVATION_TOPIC
from caseledger.operators import topic_audits
from caseledger.operators.messages import POSITION_COLUMNS, decode_keyed_observations
from caseledger.operators.series import drop_null_keys
from caseledger.operators.skew import adaptive_lookup
from caseledger.schemas import (
    DATE,
    INT,
    LONG,
    MESSAGE,
    STRING,
    TIMESTAMP,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import AppendTable, KeyedTable
from caseledger.sources.topics import TopicSource
from caseledger.streaming.control import cached, write_batches


def throughput_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of throughput per topic and window.

    Counts only increase, so the row with the highest message count is a window's latest.
    """
    schema = build_schema(
        topic=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        messages=LONG,
        keyless=LONG,
        value_bytes=LONG,
    )
    return KeyedTable(
        spark, path, schema, ["topic", "window_start"], order=["messages"]
    )


def monitor_throughput(
    messages: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a :func:`throughput_table` of one-hour windows sliding every 15 minutes."""
    windows = topic_audits.throughput(messages)
    return write_batches(windows, table.merge, checkpoint, interval, mode="update")


class DeliverySessions:
    """Message sessions per partition, stored as fixed time slots so late messages can be merged."""

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        key_fields = {
            **get_field_types(MESSAGE, topic_audits.PARTITION),
            "slot": TIMESTAMP,
        }
        schema = build_schema(
            **key_fields,
            first_sent=TIMESTAMP,
            last_sent=TIMESTAMP,
            messages=LONG,
            value_bytes=LONG,
        )
        self.gap_minutes = gap_minutes
        self.slots = KeyedTable(
            spark, path, schema, list(key_fields), order=["messages"]
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including those still open."""
        return topic_audits.delivery_sessions(self.slots.read(), self.gap_minutes)


def monitor_sessions(
    messages: DataFrame,
    sessions: DeliverySessions,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track when producers were active and how much they sent.

    A session window would shuffle a whole topic partition to one task; time slots avoid that skew.
    """
    slots = topic_audits.delivery_slots(messages, sessions.gap_minutes)
    return write_batches(
        slots, sessions.slots.merge, checkpoint, interval, mode="update"
    )


class LateArrivals:
    """Tables of late-arriving messages and of the latest date per partition and location."""

    def __init__(self, spark: SparkSession, path: str):
        key_fields = {"location": STRING, "date": DATE}
        late_schema = build_schema(
            **get_field_types(MESSAGE, POSITION_COLUMNS),
            **key_fields,
            newest_date=DATE,
            days_late=INT,
        )
        max_date_schema = build_schema(partition_no=INT, **key_fields)
        self._late = AppendTable(spark, f"{path}/late", late_schema)
        self._newest = KeyedTable(
            spark,
            f"{path}/newest",
            max_date_schema,
            ["partition_no", "location"],
            order=["date"],
        )

    def update(self, batch: DataFrame, token: str) -> None:
        """Record late observations and update the latest dates.

        Observations must have a location, and batches must be in offset order per partition.
        """
        with cached(batch):
            previous_max_dates = self._newest.read(
                matching=batch.select(self._newest.keys)
            )
            # Write late messages first: detection uses the latest dates from before this batch.
            self._late.append(
                topic_audits.find_late_observations(batch, previous_max_dates), token
            )
            self._newest.merge(batch, token)

    def read(self) -> DataFrame:
        """Return the late messages recorded so far."""
        return self._late.read()


def monitor_late_arrivals(
    source: TopicSource,
    arrivals: LateArrivals,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Flag observations dated before the latest date already seen for their location."""
    observations = decode_keyed_observations(source.subscribe(topic))
    return write_batches(observations, arrivals.update, checkpoint, interval)


class CommitDelays:
    """Tables that match observation messages to subsequent database inserts.

    Either side may arrive first, with unbounded delay, so a stream-stream join would need unbounded
    state. Events are stored in Parquet instead, and each batch rejoins only its own
    (location, date) keys.
    """

    _DAY = ["location", "date"]

    def __init__(self, spark: SparkSession, path: str, within_hours: int = 24):
        key_fields = {"location": STRING, "date": DATE}
        event_schema = build_schema(
            **key_fields,
            **get_field_types(MESSAGE, POSITION_COLUMNS),
            seq=LONG,
            time=TIMESTAMP,
            batch=STRING,
        )
        match_schema = build_schema(
            **get_field_types(MESSAGE, POSITION_COLUMNS),
            **key_fields,
            seq=LONG,
            delay_micros=LONG,
        )
        self._within_hours = within_hours
        self._events = AppendTable(spark, f"{path}/events", event_schema)
        self._matches = AppendTable(spark, f"{path}/matches", match_schema)

    def update(self, events: DataFrame, token: str) -> None:
        """Store and match messages (rows with ``offset_no``) and inserts (rows with ``seq``)."""
        with cached(events):
            self._events.append(
                events.distinct().withColumn("batch", lit(token)), token
            )
            affected = self._stored_near(events)
        is_new = col("batch") == token
        messages = affected.dropna(subset="offset_no").select(
            *POSITION_COLUMNS,
            *self._DAY,
            col("time").alias("sent_at"),
            is_new.alias("new_message"),
        )
        inserts = (
            affected.dropna(subset="seq")
            .groupBy(*self._DAY, "seq", col("time").alias("ts"))
            .agg(every(is_new).alias("new_insert"))
        )
        matches = topic_audits.match_commits(messages, inserts, self._within_hours)
        # Write each match only once, in the first batch where both sides are available.
        self._matches.append(
            matches.filter(col("new_message") | col("new_insert")), token
        )

    def read(self) -> DataFrame:
        """Return one row per message-insert match, and one with nulls per unmatched message."""
        matches = self._matches.read()
        messages = (
            self._events.read()
            .dropna(subset="offset_no")
            .select(*POSITION_COLUMNS, *self._DAY)
        )
        unmatched = messages.join(
            matches.select(*POSITION_COLUMNS).distinct(),
            list(POSITION_COLUMNS),
            "left_anti",
        )
        return matches.unionByName(unmatched, allowMissingColumns=True)

    def _stored_near(self, events: DataFrame) -> DataFrame:
        """Read stored events with matching keys, skipping files outside the match window."""
        time_range = events.agg(
            F.min("time").cast("string"), F.max("time").cast("string")
        ).first()
        min_time, max_time = (lit(bound).cast(TIMESTAMP) for bound in time_range)
        max_delay = make_dt_interval(hours=lit(self._within_hours))
        candidates = self._events.read().filter(
            col("time").between(min_time - max_delay, max_time + max_delay)
        )
        numbered = candidates.withColumn("event_no", coalesce("offset_no", "seq"))
        return adaptive_lookup(
            numbered, events.select(self._DAY).distinct(), self._DAY, "event_no"
        )


def monitor_commit_delays(
    source: TopicSource,
    changes: DataFrame,
    delays: CommitDelays,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Measure the latency between each message and its insert in a table's change stream."""
    messages = decode_keyed_observations(source.subscribe(topic)).withColumnRenamed(
        "sent_at", "time"
    )
    inserts = changes.filter(col("op") == "c").select(
        "after.location", "after.date", "seq", col("ts").alias("time")
    )
    events = messages.unionByName(drop_null_keys(inserts), allowMissingColumns=True)
    return write_batches(events, delays.update, checkpoint, interval)
