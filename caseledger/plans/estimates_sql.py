"""DuckDB SQL for the plans in :mod:`caseledger.plans.estimates` that have an exact equivalent."""

from caseledger.plans.shared_sql import DAYS_CTE

SMOOTHED_CASE_TREND = f"""
WITH RECURSIVE {DAYS_CTE}, reports AS MATERIALIZED (
    SELECT location, date, new_cases,
           row_number() OVER (PARTITION BY location ORDER BY date) AS step
    FROM days WHERE new_cases IS NOT NULL
), smoothed AS (
    SELECT *, new_cases AS level, 0::DOUBLE AS trend FROM reports WHERE step = 1
    UNION ALL
    SELECT r.*, 0.3 * r.new_cases + 0.7 * (s.level + s.trend) AS updated,
           0.1 * (updated - s.level) + 0.9 * s.trend
    FROM smoothed AS s JOIN reports AS r ON r.location = s.location AND r.step = s.step + 1
)
SELECT location, date, new_cases, level, level + 7 * trend AS projected FROM smoothed
"""
