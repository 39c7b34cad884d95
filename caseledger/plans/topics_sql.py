"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.topics`."""

from caseledger.plans.shared_sql import (
    CSV_ROWS_CTE,
    FIELD_NAMES,
    MESSAGES_CTE,
    SINCE_CUTOFF,
    json_number,
)

_VALUE_BYTES = "coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes"

DECODE_OBSERVATION_MESSAGES = f"""
WITH {MESSAGES_CTE} SELECT * EXCLUDE (sent_at, key, value, doc) FROM decoded
"""

REPLAY_TOPIC_FROM_TIME = """
SELECT partition_no, offset_no, sent_at,
       min(offset_no) FILTER (sent_at >= TIMESTAMP '2021-07-01')
           OVER (PARTITION BY partition_no) AS start_offset,
       octet_length(value) AS value_bytes
FROM topic_messages WHERE topic = 'covid' QUALIFY offset_no >= start_offset
"""

TOPIC_OFFSET_AUDIT = f"""
WITH linked AS (
    SELECT *, coalesce(offset_no - lag(offset_no) OVER log - 1, 0) AS skipped,
           sent_at < lag(sent_at) OVER log AS reversed
    FROM (SELECT 'topic_messages' AS feed, * FROM topic_messages
          UNION ALL SELECT 'change_messages', * FROM change_messages)
    WINDOW log AS (PARTITION BY feed, topic, partition_no ORDER BY offset_no)
)
SELECT feed, topic, partition_no, count(*) AS messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) FILTER (skipped > 0) AS holes, sum(skipped)::BIGINT AS missing_offsets,
       max(skipped) AS largest_hole, count(*) FILTER (reversed) AS clock_reversals,
       count(*) FILTER (value IS NULL) AS null_values, {_VALUE_BYTES}
FROM linked GROUP BY ALL
"""

LAKE_TOPIC_RECONCILIATION = f"""
WITH {CSV_ROWS_CTE}, {MESSAGES_CTE}, in_lake AS (
    SELECT location, date, count(*) AS n FROM csv_rows
    WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), in_topic AS (
    SELECT location, date, count(*) AS n FROM located GROUP BY ALL
)
SELECT location, date, coalesce(in_lake.n, 0) AS lake_rows, coalesce(in_topic.n, 0) AS topic_rows,
       CASE WHEN topic_rows = 0 THEN 'only_in_lake' WHEN lake_rows = 0 THEN 'only_in_topic'
            WHEN lake_rows > topic_rows THEN 'more_in_lake' ELSE 'more_in_topic' END AS finding
FROM in_lake FULL JOIN in_topic USING (location, date) WHERE lake_rows <> topic_rows
"""

MESSAGE_FIELD_PROFILE = f"""
WITH {MESSAGES_CTE}, members AS (
    SELECT topic, sent_at, member.key AS field, member.type AS kind
    FROM parsed, json_each(doc) AS member
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no, offset_no, member.key ORDER BY member.id DESC) = 1
)
SELECT topic, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       list_contains({FIELD_NAMES}, field) AS in_schema
FROM members GROUP BY ALL
"""

STREAM_TOPIC_THROUGHPUT = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM topic_messages
)
SELECT topic, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       count(*) FILTER (key IS NULL) AS keyless, {_VALUE_BYTES}
FROM placed GROUP BY ALL
"""

STREAM_DELIVERY_SESSIONS = f"""
WITH gaps AS (
    SELECT *, sent_at > INTERVAL 30 MINUTE
              + lag(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY sent_at) AS opens
    FROM topic_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY topic, partition_no ORDER BY sent_at) AS session_no
    FROM gaps
)
SELECT topic, partition_no, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       count(*) AS messages, {_VALUE_BYTES}
FROM numbered GROUP BY topic, partition_no, session_no
"""

STREAM_DEDUPE_MESSAGES = """
SELECT DISTINCT sha256(value) AS value_sha256, octet_length(value) AS value_bytes
FROM topic_messages WHERE topic = 'covid' AND value IS NOT NULL
"""

STREAM_WEEKLY_TOTALS = f"""
WITH {MESSAGES_CTE}, standing AS (
    SELECT location, date, doc FROM located WHERE {SINCE_CUTOFF}
    QUALIFY row_number() OVER (
        PARTITION BY location, date ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
)
SELECT location, date_trunc('week', date)::DATE AS week_start, count(*)::INT AS days,
       coalesce(sum({json_number("doc", "new_cases")}), 0) AS cases,
       coalesce(sum({json_number("doc", "new_deaths")}), 0) AS deaths
FROM standing GROUP BY ALL
"""

STREAM_LATE_OBSERVATIONS = f"""
WITH {MESSAGES_CTE}, scanned AS (
    SELECT partition_no, offset_no, location, date,
           max(date) OVER (PARTITION BY partition_no, location ORDER BY offset_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_date
    FROM located
)
SELECT *, (newest_date - date)::INT AS days_late FROM scanned WHERE newest_date > date
"""

STREAM_MESSAGE_TO_COMMIT = f"""
WITH {MESSAGES_CTE}, inserts AS (
    SELECT DISTINCT seq, ts, after.location AS place, after.date AS day
    FROM row_changes WHERE source_table = 'covid_data' AND op = 'c'
)
SELECT partition_no, offset_no, location, date, seq,
       epoch_us(ts) - epoch_us(sent_at) AS delay_micros
FROM located LEFT JOIN inserts
    ON place = location AND day = date AND ts BETWEEN sent_at AND sent_at + INTERVAL 24 HOUR
"""
