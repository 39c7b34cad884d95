"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.changes`."""

from caseledger.plans.shared_sql import (
    ENVELOPES_CTE,
    REPORT_COLUMNS,
    ROW_COLUMNS,
    SINCE_CUTOFF,
    format_each,
    envelope_image,
    json_integer,
)
from caseledger.schemas import ROW_FIELDS

_FLAT_IMAGE_COLUMNS = f"""
    before IS NOT NULL AS has_before, {format_each("before.{0} AS before_{0}", ROW_FIELDS)},
    after IS NOT NULL AS has_after, {format_each("after.{0} AS after_{0}", ROW_FIELDS)}"""
_IMAGE = f"struct_pack({ROW_COLUMNS})"

_EVENTS_CTE = f"""events AS (
    SELECT DISTINCT source_table, row_id, seq, ts, op, before,
           {format_each("CASE WHEN op <> 'd' THEN after.{0} END AS {0}", ROW_FIELDS)}
    FROM row_changes
    UNION ALL BY NAME SELECT 'covid_data' AS source_table, 'c' AS op, * FROM snapshot_old
), watched AS (
    SELECT * FROM events WHERE source_table = 'covid_data'
), last_events AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY source_table, row_id ORDER BY seq DESC NULLS LAST) = 1
), replica AS (
    SELECT row_id, {ROW_COLUMNS}, seq AS last_seq
    FROM last_events WHERE source_table = 'covid_data' AND op <> 'd'
)"""

CAPTURE_TABLE_CHANGES = f"""
SELECT 'covid.covid_data' AS topic, is_snapshot, row_id, seq, op, ts, {_FLAT_IMAGE_COLUMNS}
FROM (SELECT DISTINCT false AS is_snapshot, * FROM row_changes WHERE source_table = 'covid_data'
      UNION ALL BY NAME
      SELECT true AS is_snapshot, row_id, 0 AS seq, 'c' AS op, {_IMAGE} AS after FROM snapshot_old)
"""

ROUTE_CHANGES = """
SELECT 'covid.' || source_table || '.changes' AS topic, source_table, row_id, seq, op, ts
FROM row_changes WHERE source_table IN ('covid_data', 'covid_archive')
"""

DIFF_SNAPSHOTS = f"""
SELECT row_id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
       {_FLAT_IMAGE_COLUMNS}
FROM (SELECT row_id, {_IMAGE} AS before FROM snapshot_old)
FULL JOIN (SELECT row_id, {_IMAGE} AS after FROM snapshot_new) USING (row_id)
WHERE before IS DISTINCT FROM after
"""

POLL_TABLE_CHANGES = f"""
SELECT row_id, row_number() OVER (ORDER BY poll, row_id) AS seq, * EXCLUDE (row_id, poll)
FROM (SELECT 2 AS poll, * FROM ({DIFF_SNAPSHOTS})
      UNION ALL BY NAME
      SELECT 1 AS poll, row_id, 'c' AS op, false AS has_before, true AS has_after,
             {format_each("{0} AS after_{0}", ROW_FIELDS)}
      FROM snapshot_old)
"""

DECODE_CHANGE_MESSAGES = f"""
WITH {ENVELOPES_CTE}
SELECT topic, partition_no, offset_no, status,
       {format_each("if(status = 'ok', {0}, NULL) AS {0}", ("row_id", "source_table", "op", "seq"))},
       CASE WHEN status = 'ok' THEN epoch_ms({json_integer("doc", "ts_ms")}) END AS ts,
       {envelope_image("before")} AS before, {envelope_image("after")} AS after
FROM envelopes
"""

SCHEMA_HISTORY = f"""
WITH {ENVELOPES_CTE}, shown AS (
    SELECT source_table, seq,
           unnest(list_concat(json_keys(doc, 'before'), json_keys(doc, 'after'))) AS field
    FROM envelopes WHERE source_table IS NOT NULL AND seq IS NOT NULL
)
SELECT source_table, field, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT seq) AS changes,
       min(seq) > min(min(seq)) OVER (PARTITION BY source_table) AS added_later
FROM shown GROUP BY source_table, field
"""

APPLY_CHANGES = f"WITH {_EVENTS_CTE} SELECT * FROM replica"

DEDUPE_CHANGE_STREAM = f"""
SELECT DISTINCT seq, tx_id, source_table, row_id, op, ts, {_FLAT_IMAGE_COLUMNS} FROM row_changes
"""

STREAM_REPLICAS = f"""
WITH {_EVENTS_CTE}
SELECT source_table, row_id, op = 'd' AS deleted, seq AS last_seq, {ROW_COLUMNS} FROM last_events
"""

REPORT_FROM_CHANGES = f"""
WITH {_EVENTS_CTE} SELECT row_id, {REPORT_COLUMNS} FROM replica WHERE {SINCE_CUTOFF}
"""

LOCATION_TOTALS_FROM_CHANGES = f"""
WITH {_EVENTS_CTE}
SELECT location, count(*) AS row_count,
       coalesce(sum(new_cases) FILTER (isfinite(new_cases)), 0) AS cases,
       coalesce(sum(new_deaths) FILTER (isfinite(new_deaths)), 0) AS deaths
FROM replica GROUP BY location
"""

ROW_VERSION_HISTORY = f"""
WITH {_EVENTS_CTE}
SELECT row_id, count(*) FILTER (op <> 'd') OVER log AS version_no,
       seq AS from_seq, lead(seq) OVER log AS to_seq,
       ts AS valid_from, lead(ts) OVER log AS valid_to,
       lead(seq) OVER log IS NULL AS is_current, {ROW_COLUMNS}
FROM watched WINDOW log AS (PARTITION BY row_id ORDER BY seq NULLS FIRST) QUALIFY op <> 'd'
"""

TABLE_AS_OF = f"""
WITH {_EVENTS_CTE}, dated AS (
    SELECT *, unnest([DATE '2021-08-01', DATE '2022-01-01', DATE '2024-01-01']) AS as_of
    FROM watched
)
SELECT as_of, row_id, {ROW_COLUMNS}, seq AS last_seq
FROM dated WHERE seq IS NULL OR ts < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, row_id ORDER BY seq DESC NULLS LAST) = 1
    AND op <> 'd'
"""

_DIFFERING_FIELDS = format_each(
    "CASE WHEN ours.{0} IS DISTINCT FROM theirs.{0} THEN '{0}' END", ROW_FIELDS
)
RECONCILE_REPLICA = f"""
WITH {_EVENTS_CTE}, compared AS (
    SELECT coalesce(ours.row_id, theirs.row_id) AS row_id,
           concat_ws(',', {_DIFFERING_FIELDS}) AS differing,
           CASE WHEN ours.row_id IS NULL THEN 'missing' WHEN theirs.row_id IS NULL THEN 'extra'
                WHEN differing <> '' THEN 'different' END AS finding
    FROM replica AS ours FULL JOIN snapshot_new AS theirs ON ours.row_id = theirs.row_id
)
SELECT row_id, finding, CASE WHEN finding = 'different' THEN differing END AS fields, last_seq
FROM compared
LEFT JOIN (SELECT row_id, max(seq) AS last_seq FROM watched GROUP BY ALL) USING (row_id)
WHERE finding IS NOT NULL
"""

CHANGE_LOG_AUDIT = f"""
WITH {_EVENTS_CTE}, linked AS (
    SELECT *, lag(seq) OVER log AS previous_seq,
           lag(CASE WHEN op <> 'd' THEN {_IMAGE} END) OVER log AS prior_state
    FROM watched WINDOW log AS (PARTITION BY row_id ORDER BY seq NULLS FIRST)
)
SELECT seq, row_id, op, previous_seq,
       CASE WHEN op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
            WHEN op = 'c' AND prior_state IS NOT NULL THEN 'insert_of_existing'
            WHEN op <> 'c' AND prior_state IS NULL THEN 'change_of_absent'
            WHEN op <> 'c' AND before IS NOT NULL AND before IS DISTINCT FROM prior_state
                THEN 'stale_before' END AS finding
FROM linked WHERE finding IS NOT NULL
"""

COMPACT_CHANGE_LOG = f"""
WITH spans AS (
    SELECT source_table, row_id, min(seq) AS first_seq, max(seq) AS last_seq,
           count(DISTINCT seq) AS changes,
           first(op ORDER BY seq) <> 'c' AS was_there, last(op ORDER BY seq) <> 'd' AS is_there,
           first(before ORDER BY seq) AS opening, last(after ORDER BY seq) AS closing
    FROM row_changes GROUP BY ALL
), net AS (
    SELECT *, CASE WHEN was_there THEN opening END AS before,
           CASE WHEN is_there THEN closing END AS after
    FROM spans WHERE was_there OR is_there
)
SELECT source_table, row_id,
       CASE WHEN was_there AND is_there THEN 'u' WHEN is_there THEN 'c' ELSE 'd' END AS op,
       first_seq, last_seq, changes, {_FLAT_IMAGE_COLUMNS}
FROM net
"""

CHANGED_FIELD_AUDIT = """
WITH edits AS (
    SELECT DISTINCT *, date_trunc('month', ts)::DATE AS month
    FROM row_changes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
)
""" + format_each(
    """SELECT source_table, month, '{0}' AS field, count(*) AS updates,
              count(*) FILTER (before.{0} IS NULL) AS filled,
              count(*) FILTER (after.{0} IS NULL) AS cleared, count(DISTINCT row_id) AS rows_touched
       FROM edits WHERE before.{0} IS DISTINCT FROM after.{0} GROUP BY source_table, month""",
    ROW_FIELDS,
    " UNION ALL ",
)

CACHE_INVALIDATIONS = """
WITH touches AS (
    SELECT seq, ts, unnest([before, after]) AS image
    FROM row_changes WHERE source_table = 'covid_data'
)
SELECT image.location AS location, date_trunc('month', image.date)::DATE AS month,
       date_trunc('hour', ts) AS hour_start, count(DISTINCT seq) AS changes, max(seq) AS last_seq
FROM touches WHERE image.location IS NOT NULL AND image.date IS NOT NULL GROUP BY ALL
"""
