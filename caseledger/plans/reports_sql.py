"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.reports`."""

from caseledger.plans.shared_sql import (
    MESSAGES_CTE,
    REPORT_COLUMNS,
    SINCE_CUTOFF,
    format_each,
)
from caseledger.schemas import MEASURES, REPORT_FIELDS

RATE_REPORT = f"SELECT {REPORT_COLUMNS} FROM observations WHERE {SINCE_CUTOFF}"

COHORT_SIZES = f"""
SELECT obs_id, location, date, population - total_deaths AS living,
       median_age / 100 * living AS people_median_age,
       aged_65_older / 100 * living AS people_aged_65_older,
       aged_70_older / 100 * living AS people_aged_70_older
FROM observations WHERE {SINCE_CUTOFF}
"""

LOAD_REPORT_FROM_TOPIC = f"""
WITH {MESSAGES_CTE} SELECT {REPORT_COLUMNS} FROM decoded WHERE topic = 'covid' AND {SINCE_CUTOFF}
"""

LOAD_REPORT_EXACTLY_ONCE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no, {REPORT_COLUMNS}
FROM decoded WHERE topic = 'covid' AND {SINCE_CUTOFF}
"""

_ANY_MISTYPED = format_each(
    "({0} IS NULL AND json_type(doc, '{0}') <> 'NULL')", MEASURES, " OR "
)
LOAD_REPORT_WITH_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, offset_no,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN date IS NULL THEN 'bad_date'
            WHEN NOT {SINCE_CUTOFF} THEN 'before_cutoff'
            WHEN {_ANY_MISTYPED} THEN 'loaded_with_nulls'
            ELSE 'loaded' END AS outcome,
       date
FROM decoded WHERE topic = 'covid'
"""

UPSERT_REPORT_FROM_TOPIC = f"""
WITH {MESSAGES_CTE}
SELECT {REPORT_COLUMNS}, sent_at
FROM decoded WHERE topic = 'covid' AND location IS NOT NULL AND {SINCE_CUTOFF}
QUALIFY row_number() OVER (
    PARTITION BY location, date ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
"""

BACKFILL_REPORT_MONTHS = f"""
SELECT {REPORT_COLUMNS}, obs_id, date_trunc('month', date)::DATE AS month,
       bool_or(loaded_at >= TIMESTAMP '2021-07-15')
           OVER (PARTITION BY date_trunc('month', date)) AS month_rewritten
FROM observations WHERE location IS NOT NULL AND {SINCE_CUTOFF}
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY obs_id DESC) = 1
"""

EXPORT_REPORT_TO_TOPIC = f"""
SELECT 'covid_new_rate' AS topic, NULL::VARCHAR AS message_key,
       {format_each("({0} IS NOT NULL)::INT", REPORT_FIELDS, " + ")} AS member_count, *
FROM ({RATE_REPORT})
"""

EXPORT_REPORT_CHANGES = f"""
WITH earlier AS (SELECT row_id, {REPORT_COLUMNS} FROM snapshot_old WHERE {SINCE_CUTOFF}),
     later AS (SELECT row_id, {REPORT_COLUMNS} FROM snapshot_new WHERE {SINCE_CUTOFF})
SELECT row_id, CASE WHEN row_id IN (SELECT row_id FROM earlier) THEN 'u' ELSE 'c' END AS op,
       * EXCLUDE (row_id)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT row_id, 'd', * EXCLUDE (row_id) FROM earlier ANTI JOIN later USING (row_id)
"""
