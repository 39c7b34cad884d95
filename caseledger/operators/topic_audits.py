"""Audits of topic contents and message delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from caseledger.functions.dates import epoch_micros, timestamp_literal
from caseledger.functions.json_text import member_name, member_type, members
from caseledger.functions.numbers import zero_if_null
from caseledger.operators import csv_lines, skew
from caseledger.operators.messages import (
    POSITION_COLUMNS,
    decode_keyed_observations,
    value_bytes,
)
from caseledger.schemas import OBSERVATION_FIELDS

PARTITION = ("topic", "partition_no")


def audit_offsets(messages: DataFrame, keys: tuple[str, ...] = PARTITION) -> DataFrame:
    """Summarise message volume, offset gaps and out-of-order timestamps per partition."""
    metadata = messages.select(
        *keys,
        "offset_no",
        "sent_at",
        col("value").isNull().alias("is_null"),
        value_bytes().alias("bytes"),
    )
    with_previous = skew.with_window_scans(
        metadata, keys, "offset_no", prior=skew.lag_scan(struct("offset_no", "sent_at"))
    )
    offset_gap = zero_if_null(col("offset_no") - col("prior.offset_no") - 1)
    return with_previous.groupBy(*keys).agg(
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count_if(offset_gap > 0).alias("holes"),
        F.sum(offset_gap).alias("missing_offsets"),
        F.max(offset_gap).alias("largest_hole"),
        count_if(col("sent_at") < col("prior.sent_at")).alias("clock_reversals"),
        count_if("is_null").alias("null_values"),
        F.sum("bytes").alias("value_bytes"),
    )


def field_profile(messages: DataFrame) -> DataFrame:
    """Profile each topic's top-level JSON fields: type, count, and first and last send time."""
    member = col("member")
    return (
        messages.withColumn("member", explode(members(col("value"))))
        .withColumns({"field": member_name(member), "json_type": member_type(member)})
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("in_schema", col("field").isin(*OBSERVATION_FIELDS))
    )


def reconcile_with_lake(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the location-days whose row counts differ between the CSV files and a topic."""
    keys = ["location", "date"]
    # Weight headers by -1 to cancel them out of the line counts, which avoids a join.
    headers = csv_lines.extract_file_headers(lines).select(
        col("header").alias("line"), lit(-1)
    )
    weighted = lines.select("line", lit(1).alias("lake_rows")).union(headers)
    lake_df = csv_lines.with_location_and_date(weighted).select(*keys, "lake_rows")
    topic_df = decode_keyed_observations(messages).select(
        *keys, lit(1).alias("topic_rows")
    )
    lake_rows = col("lake_rows")
    topic_rows = col("topic_rows")
    mismatch_type = (
        when(topic_rows == 0, "only_in_lake")
        .when(lake_rows == 0, "only_in_topic")
        .when(lake_rows > topic_rows, "more_in_lake")
        .otherwise("more_in_topic")
    )
    return (
        lake_df.dropna(subset=keys)
        .unionByName(topic_df, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("lake_rows", "topic_rows")
            )
        )
        .filter(lake_rows != topic_rows)
        .withColumn("finding", mismatch_type)
    )


def offsets_for_time(messages: DataFrame, start: datetime) -> DataFrame:
    """Return each partition's ``start_offset``: the lowest sent at or after ``start``, if any."""
    sent_since = messages.filter(col("sent_at") >= timestamp_literal(start))
    return sent_since.groupBy("partition_no").agg(
        F.min("offset_no").alias("start_offset")
    )


def throughput(
    messages: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Count messages and bytes per topic in sliding send-time windows (batch or streaming)."""
    windows = messages.groupBy("topic", F.window("sent_at", length, slide)).agg(
        count("*").alias("messages"),
        count_if(col("key").isNull()).alias("keyless"),
        F.sum(value_bytes()).alias("value_bytes"),
    )
    bounds = [
        col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return windows.select("topic", *bounds, "messages", "keyless", "value_bytes")


def delivery_slots(messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate traffic per partition in tumbling windows of ``gap_minutes`` (batch or streaming).

    A gap long enough to end a session cannot fit inside a window, so sessions are unions of
    whole windows.
    """
    window_start = F.window("sent_at", f"{gap_minutes} minutes")["start"].alias("slot")
    return messages.groupBy(*PARTITION, window_start).agg(
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        count("*").alias("messages"),
        F.sum(value_bytes()).alias("value_bytes"),
    )


def delivery_sessions(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge :func:`delivery_slots` into sessions split by inactivity longer than ``gap_minutes``.

    The number of slots per partition is bounded by the time range, regardless of message volume.
    """
    window = Window.partitionBy(*PARTITION).orderBy("slot")
    idle_time = col("first_sent") - lag("last_sent").over(window)
    return (
        slots.withColumn("opens", idle_time > make_dt_interval(mins=lit(gap_minutes)))
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*PARTITION, "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("messages").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
        )
        .drop("session")
    )


def find_late_observations(
    observations: DataFrame, max_dates: DataFrame | None = None
) -> DataFrame:
    """Return messages dated before an earlier message for the same location and partition.

    ``observations`` is the output of :func:`decode_keyed_observations`. ``max_dates`` summarises
    all preceding messages as the maximum ``date`` per ``partition_no`` and ``location``.
    """
    events = observations.select(*POSITION_COLUMNS, "location", "date")
    if max_dates is not None:
        events = events.unionByName(max_dates.withColumn("offset_no", lit(-(2**63))))
    with_max_date = skew.with_window_scans(
        events,
        ["partition_no", "location"],
        "offset_no",
        newest_date=skew.preceding_max_scan(col("date")),
    )
    with_lateness = with_max_date.withColumn(
        "days_late", datediff("newest_date", "date")
    )
    return with_lateness.filter(col("days_late") > 0)


def match_commits(
    observations: DataFrame, inserts: DataFrame, within_hours: int
) -> DataFrame:
    """Join messages to inserts with the same location and date up to ``within_hours`` later.

    ``inserts`` has ``seq``, ``ts``, ``location`` and ``date``. The commit date is part of the
    join key, which limits fan-out when a location-day is resent over several years.
    """
    deadline = col("sent_at") + make_dt_interval(hours=lit(within_hours))
    candidate_days = sequence(col("sent_at").cast("date"), deadline.cast("date"))
    candidates = skew.salted_join(
        observations.withColumn("commit_day", explode(candidate_days)),
        inserts.withColumn("commit_day", col("ts").cast("date")),
        ["location", "date", "commit_day"],
        spread_by=("offset_no", "seq"),
    )
    delay = epoch_micros(col("ts")) - epoch_micros(col("sent_at"))
    matches = candidates.filter(col("ts").between(col("sent_at"), deadline))
    return matches.withColumn("delay_micros", delay).drop("commit_day")
