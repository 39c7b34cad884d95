"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.quality`."""

from caseledger.plans.shared_sql import DAYS_CTE, format_each
from caseledger.schemas import MEASURES, OBSERVATION_FIELDS

MEASURE_PROFILE = f"""
SELECT year(date)::INT AS year, measure, count(*) AS row_count,
       count(*) FILTER (figure IS NULL) AS nulls,
       count(*) FILTER (NOT isfinite(figure)) AS non_finite,
       count(*) FILTER (isfinite(figure) AND figure < 0) AS negatives,
       min(figure) FILTER (isfinite(figure)) AS min_value,
       max(figure) FILTER (isfinite(figure)) AS max_value,
       avg(figure) FILTER (isfinite(figure)) AS mean_value,
       count(DISTINCT location) FILTER (isfinite(figure)) AS locations
FROM observations UNPIVOT INCLUDE NULLS (figure FOR measure IN ({", ".join(MEASURES)}))
GROUP BY ALL
"""

OBSERVATION_REVISIONS = f"""
SELECT location, date, count(*) AS deliveries,
       count(DISTINCT struct_pack({", ".join(OBSERVATION_FIELDS)})) AS versions,
       first(new_cases ORDER BY obs_id) AS first_new_cases,
       last(new_cases ORDER BY obs_id) AS last_new_cases,
       first(loaded_at ORDER BY obs_id) AS first_loaded_at,
       last(loaded_at ORDER BY obs_id) AS last_loaded_at
FROM observations WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY location, date HAVING count(*) > 1
"""

REPORTING_GAPS = f"""
WITH {DAYS_CTE}, gaps AS (
    SELECT location, date + 1 AS gap_start,
           lead(date) OVER (PARTITION BY location ORDER BY date) - 1 AS gap_end
    FROM days WHERE new_cases IS NOT NULL QUALIFY gap_end >= gap_start
)
SELECT gaps.location, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS days,
       (gap_end - gap_start + 1 - count(seen.date))::INT AS absent_days
FROM gaps LEFT JOIN days AS seen
    ON seen.location = gaps.location AND seen.date BETWEEN gap_start AND gap_end
GROUP BY gaps.location, gap_start, gap_end
"""

_TOTALS = format_each(
    "SELECT location, date, '{0}' AS measure, total_{0} AS total, new_{0} AS daily FROM days",
    ("cases", "deaths", "tests", "vaccinations"),
    " UNION ALL ",
)
CUMULATIVE_TOTAL_AUDIT = f"""
WITH {DAYS_CTE}, steps AS (
    SELECT location, date, measure, lag(date) OVER series AS previous_date,
           total - lag(total) OVER series AS step, daily
    FROM ({_TOTALS}) WHERE total IS NOT NULL
    WINDOW series AS (PARTITION BY location, measure ORDER BY date)
)
SELECT *, CASE WHEN step < 0 THEN 'decrease'
               WHEN previous_date = date - 1 AND abs(daily - step) > 0.5 THEN 'mismatch'
          END AS finding
FROM steps WHERE finding IS NOT NULL
"""

PER_CAPITA_AUDIT = f"""
WITH figures AS (
    SELECT obs_id, location, date, people, measure, figure
    FROM (SELECT *, population AS people FROM observations)
    UNPIVOT (figure FOR measure IN ({", ".join(MEASURES)}))
    WHERE isfinite(figure) AND isfinite(people) AND people > 0
), rates AS (
    SELECT *, split_part(measure, '_per_', 1) AS counted,
           CASE split_part(measure, '_per_', 2)
               WHEN 'hundred' THEN 1e2 WHEN 'thousand' THEN 1e3 WHEN 'million' THEN 1e6 END AS unit
    FROM figures WHERE unit IS NOT NULL
)
SELECT r.obs_id, r.location, r.date, r.measure, r.figure AS reported,
       c.figure / c.people * unit AS expected
FROM rates AS r JOIN figures AS c ON c.obs_id = r.obs_id AND c.measure = r.counted
WHERE abs(reported - expected) > abs(expected) * 0.01 + 0.01
"""

_RULE_VIOLATIONS = " UNION ".join(
    f"""SELECT obs_id, location, date, '{rule}' AS rule FROM observations
        WHERE {left_expr} > {right_expr} AND isfinite({left_expr}) AND isfinite({right_expr})"""
    for rule, left_expr, right_expr in [
        ("negative_total", "0", "total_cases"),
        ("negative_total", "0", "total_deaths"),
        ("negative_total", "0", "total_tests"),
        ("negative_total", "0", "total_vaccinations"),
        ("deaths_above_cases", "total_deaths", "total_cases"),
        ("deaths_above_population", "total_deaths", "population"),
        ("vaccinated_above_population", "people_vaccinated", "population"),
        ("vaccinated_above_doses", "people_vaccinated", "total_vaccinations"),
        ("fully_above_vaccinated", "people_fully_vaccinated", "people_vaccinated"),
        ("intensive_care_above_hospital", "icu_patients", "hosp_patients"),
        ("older_cohort_larger", "aged_70_older", "aged_65_older"),
        ("share_above_100", "aged_65_older", "100"),
        ("share_above_100", "aged_70_older", "100"),
        ("share_above_100", "stringency_index", "100"),
        ("dated_after_its_load", "date", "loaded_at::DATE + 1"),
    ]
)
PLAUSIBILITY_AUDIT = f"""
SELECT location, rule, count(*) AS loads, min(date) AS first_date, max(date) AS last_date,
       max(obs_id) AS last_obs_id
FROM ({_RULE_VIOLATIONS} UNION SELECT obs_id, location, date, 'no_population' FROM observations
      WHERE population <= 0 AND isfinite(population))
GROUP BY ALL
"""

REPORTING_DELAYS = """
SELECT location, date_trunc('month', date)::DATE AS month, count(*) AS days,
       count(*) FILTER (delay > 1) AS late_days, median(delay) AS median_delay,
       max(delay)::INT AS longest_delay
FROM (SELECT location, date, min(loaded_at::DATE - date) AS delay FROM observations GROUP BY ALL)
WHERE location IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

LOCATION_NAME_VARIANTS = """
WITH counted AS (
    SELECT location, nfc_normalize(lower(trim(location, ' '))) AS folded, count(*) AS row_count
    FROM observations WHERE location IS NOT NULL GROUP BY ALL
)
SELECT location,
       first_value(location) OVER (PARTITION BY folded ORDER BY row_count DESC, location)
           AS canonical,
       row_count, (count(*) OVER (PARTITION BY folded))::INT AS spellings
FROM counted QUALIFY spellings > 1
"""

CASE_SPIKE_OUTLIERS = f"""
WITH {DAYS_CTE}, surrounded AS (
    SELECT location, date, new_cases, list(new_cases) OVER nearby AS counts,
           median(new_cases) OVER nearby AS local_median
    FROM days WHERE new_cases IS NOT NULL
    WINDOW nearby AS (PARTITION BY location ORDER BY date
                      RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 14 DAY FOLLOWING)
), measured AS (
    SELECT * EXCLUDE (counts), list_median([abs(n - local_median) FOR n IN counts]) AS spread
    FROM surrounded WHERE len(counts) >= 15
)
SELECT *, (new_cases - local_median) / greatest(spread, 1) AS score
FROM measured WHERE abs(score) > 6
"""
