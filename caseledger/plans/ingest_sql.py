"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.ingest`."""

from caseledger.plans.shared_sql import (
    CSV_ROWS_CTE,
    FIELD_NAMES,
    REPORT_COLUMNS,
    SINCE_CUTOFF,
    csv_value,
    format_each,
    valid_date,
)
from caseledger.schemas import MEASURES, OBSERVATION_FIELDS

INGEST_CSV_TO_TOPIC = f"""
WITH {CSV_ROWS_CTE}
SELECT 'covid' AS topic, NULL::VARCHAR AS message_key,
       {format_each("({0} IS NOT NULL)::INT", OBSERVATION_FIELDS, " + ")} AS member_count,
       * EXCLUDE (file_id)
FROM csv_rows
"""

INGEST_RESUME_AFTER_STOP = f"""
WITH {CSV_ROWS_CTE}, runs AS (
    SELECT file_id, (ntile(2) OVER (ORDER BY file_id))::INT AS run_no
    FROM (SELECT DISTINCT file_id FROM lake_lines)
)
SELECT run_no, location, count(*) AS messages, min(date) AS first_date, max(date) AS last_date
FROM csv_rows JOIN runs USING (file_id) GROUP BY ALL
"""

INGEST_WITH_HEADER_CHECK = f"""
WITH {CSV_ROWS_CTE}, files AS (
    SELECT file_id, coalesce(any_value(fields) FILTER (place = 1), []) AS names,
           count(*) FILTER (place > 1) AS data_lines
    FROM (SELECT DISTINCT file_id FROM lake_lines) LEFT JOIN filled USING (file_id) GROUP BY ALL
)
SELECT file_id, len(names)::INT AS header_fields,
       list_min([n FOR n IN generate_series(1, greatest(len(names), 56))
                 IF lower(names[n]) IS DISTINCT FROM {FIELD_NAMES}[n]])::INT AS first_mismatch,
       first_mismatch IS NULL AS accepted, data_lines,
       CASE WHEN accepted THEN data_lines ELSE 0 END AS published
FROM files
"""

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_FIRST_BAD_MEASURE = " ".join(
    f"""WHEN fields[{position}] <> '' AND NOT (regexp_full_match(fields[{position}], '{_DECIMAL}')
        AND isfinite(try_cast(fields[{position}] AS DOUBLE))) THEN '{name}'"""
    for position, name in enumerate(OBSERVATION_FIELDS, 1)
    if name in MEASURES
)
INGEST_WITH_LINE_QUARANTINE = f"""
WITH {CSV_ROWS_CTE}, judged AS (
    SELECT *, CASE {_FIRST_BAD_MEASURE} END AS bad_measure,
           CASE WHEN line = header THEN 'repeated_header'
                WHEN len(fields) < 56 THEN 'too_few_fields'
                WHEN len(fields) > 56 THEN 'too_many_fields'
                WHEN {valid_date("fields[4]")} IS NULL THEN 'bad_date'
                WHEN bad_measure IS NOT NULL THEN 'bad_number' END AS reason
    FROM filled WHERE place > 1
)
SELECT file_id, line_no, reason,
       CASE reason WHEN 'bad_date' THEN 'date' WHEN 'bad_number' THEN bad_measure END AS bad_field,
       len(fields)::INT AS field_count, line
FROM judged WHERE reason IS NOT NULL
"""

_COLUMNS_BY_HEADER = ", ".join(
    csv_value(name, f"fields[list_position(names, '{name}')]")
    for name in OBSERVATION_FIELDS
)
LAKE_TO_TABLE_BY_HEADER = f"""
WITH {CSV_ROWS_CTE}, headers AS (
    SELECT file_id, [lower(field) FOR field IN fields] AS names FROM filled WHERE place = 1
)
SELECT file_id, {_COLUMNS_BY_HEADER} FROM filled JOIN headers USING (file_id) WHERE line <> header
"""

CSV_TO_CONSOLE_END_TO_END = f"""
WITH {CSV_ROWS_CTE} SELECT {REPORT_COLUMNS} FROM csv_rows WHERE {SINCE_CUTOFF}
"""
