"""DuckDB SQL equivalents of the plans in :mod:`caseledger.plans.indicators`."""

from caseledger.plans.shared_sql import DAYS_CTE, MORTALITY_RATE, VACCINATION_RATE

_TRAILING_DAYS_WINDOW = (
    "PARTITION BY location ORDER BY date RANGE INTERVAL ({0} - 1) DAY PRECEDING"
)

LATEST_RATES = f"""
WITH {DAYS_CTE}
SELECT location, max(date) AS last_date,
       max(date) FILTER (d.mortality_rate IS NOT NULL) AS mortality_date,
       arg_max(d.mortality_rate, date) AS mortality_rate,
       max(date) FILTER (d.vaccination_rate IS NOT NULL) AS vaccination_date,
       arg_max(d.vaccination_rate, date) AS vaccination_rate
FROM report_days AS d GROUP BY location
"""

VACCINATION_RATE_FILLED = f"""
WITH {DAYS_CTE}, known AS (
    SELECT location, date, vaccination_rate AS rate FROM report_days WHERE rate IS NOT NULL
), calendar AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known GROUP BY location
)
SELECT c.location, c.date,
       CASE WHEN a.date = c.date THEN a.rate
            ELSE a.rate + (b.rate - a.rate) * (c.date - a.date) / (b.date - a.date)
       END AS vaccination_rate,
       a.date <> c.date AS is_filled
FROM calendar AS c
ASOF JOIN known AS a ON a.location = c.location AND c.date >= a.date
ASOF JOIN known AS b ON b.location = c.location AND c.date <= b.date
"""

ROLLING_INCIDENCE = f"""
WITH {DAYS_CTE}
SELECT location, date, avg(new_cases) OVER seven AS cases_avg_7d,
       avg(new_deaths) OVER seven AS deaths_avg_7d,
       (count(new_cases) OVER fourteen)::INT AS days_reported_14d,
       CASE WHEN population > 0 THEN sum(new_cases) OVER fourteen / population * 100000 END
           AS incidence_14d
FROM days WINDOW seven AS ({_TRAILING_DAYS_WINDOW.format(7)}), fourteen AS ({_TRAILING_DAYS_WINDOW.format(14)})
"""

WEEKLY_INDICATORS = f"""
WITH {DAYS_CTE}, weeks AS (
    SELECT location, date_trunc('week', date)::DATE AS week_start, count(*)::INT AS day_count,
           sum(new_cases) AS cases, sum(new_deaths) AS deaths,
           max(hosp_patients) AS peak_hospital, max(icu_patients) AS peak_icu,
           sum(new_cases) FILTER (new_tests IS NOT NULL) AS positives,
           sum(new_tests) FILTER (new_cases IS NOT NULL) AS tests
    FROM days GROUP BY ALL
)
SELECT w.location, w.week_start, w.day_count AS days, w.cases, w.deaths,
       CASE WHEN earlier.cases > 0 THEN w.cases / earlier.cases END AS case_ratio,
       w.peak_hospital, w.peak_icu,
       CASE WHEN w.tests > 0 THEN w.positives / w.tests * 100 END AS positivity
FROM weeks AS w LEFT JOIN weeks AS earlier
    ON earlier.location = w.location AND earlier.week_start = w.week_start - 7
"""

MONTHLY_ROLLUP = f"""
WITH {DAYS_CTE}, levels AS (
    SELECT month, unnest(['location', 'continent', 'all']) AS level,
           continent AS region, location AS place, new_cases, new_deaths
    FROM report_days
), totals AS (
    SELECT month, level, CASE WHEN level <> 'all' THEN region END AS continent,
           CASE WHEN level = 'location' THEN place END AS location,
           count(DISTINCT place) AS locations, count(*) AS days,
           coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths
    FROM levels GROUP BY ALL
)
SELECT *, deaths / nullif(cases, 0) * 100 AS deaths_per_100_cases FROM totals
"""

CONTINENT_DAILY_RATES = f"""
WITH {DAYS_CTE}, kept AS (
    SELECT continent, location, date, total_cases, total_deaths, population,
           last_value(people_vaccinated IGNORE NULLS) OVER own AS vaccinated,
           lead(date, 1, DATE 'infinity') OVER own AS replaced_on
    FROM report_days
    WHERE continent IS NOT NULL AND total_cases + total_deaths + population IS NOT NULL
    WINDOW own AS (PARTITION BY continent, location ORDER BY date)
), pooled AS (
    SELECT d.continent, d.date, count(*) AS locations, sum(total_cases) AS total_cases,
           sum(total_deaths) AS total_deaths, sum(population) AS population,
           coalesce(sum(vaccinated), 0) AS people_vaccinated
    FROM (SELECT DISTINCT continent, date FROM kept) AS d
    JOIN kept ON kept.continent = d.continent AND kept.date <= d.date AND d.date < replaced_on
    GROUP BY ALL
)
SELECT *, {MORTALITY_RATE} AS mortality_rate, {VACCINATION_RATE} AS vaccination_rate FROM pooled
"""

TOP_MORTALITY_BY_MONTH = f"""
WITH {DAYS_CTE}, month_ends AS (
    SELECT * FROM report_days WHERE total_cases >= 1000 AND total_deaths IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, month ORDER BY date DESC) = 1
)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY mortality_rate DESC, location))::INT
           AS rank_no,
       location, date, mortality_rate
FROM month_ends QUALIFY rank_no <= 10
"""

VACCINATION_MILESTONES = f"""
WITH {DAYS_CTE}, goals AS (
    SELECT *, unnest([10, 25, 50, 70]) AS milestone FROM report_days WHERE vaccination_rate > 0
)
SELECT location, milestone, min(date) AS started_on,
       min(date) FILTER (vaccination_rate >= milestone) AS reached_on,
       (reached_on - started_on)::INT AS days_taken
FROM goals GROUP BY location, milestone
"""

OUTBREAK_WAVES = f"""
WITH {DAYS_CTE}, high AS (
    SELECT *, coalesce(sum(new_cases) OVER ({_TRAILING_DAYS_WINDOW.format(7)}), 0) AS week_cases
    FROM days QUALIFY population > 0 AND week_cases * 1000 >= population
), runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY location ORDER BY date))::INT AS run FROM high
)
SELECT location, min(date) AS start_date, max(date) AS end_date,
       first(date ORDER BY week_cases DESC, date) AS peak_date, max(week_cases) AS peak_week_cases,
       coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths
FROM runs GROUP BY location, run HAVING count(*) >= 7
"""

CASE_DEATH_LAG = f"""
WITH {DAYS_CTE}, shifted AS (
    SELECT location, date, new_cases, unnest(range(29))::INT AS lag_days
    FROM days WHERE new_cases IS NOT NULL
), lags AS (
    SELECT c.location, lag_days, corr(c.new_cases, d.new_deaths) AS correlation, count(*) AS pairs
    FROM shifted AS c JOIN days AS d ON d.location = c.location AND d.date = c.date + lag_days
    WHERE d.new_deaths IS NOT NULL GROUP BY ALL
    HAVING pairs >= 30 AND count(DISTINCT c.new_cases) > 1 AND count(DISTINCT d.new_deaths) > 1
)
SELECT * FROM lags
QUALIFY row_number() OVER (PARTITION BY location ORDER BY round(correlation, 9) DESC, lag_days) = 1
"""

FATALITY_BY_VACCINATION_BAND = f"""
WITH {DAYS_CTE}, bands AS (
    SELECT least(floor(c.vaccination_rate / 10) * 10, 90)::INT AS band,
           count(*) AS location_days, count(DISTINCT c.location) AS locations,
           sum(c.new_cases) AS cases, sum(d.new_deaths) AS later_deaths
    FROM report_days AS c JOIN report_days AS d ON d.location = c.location AND d.date = c.date + 14
    WHERE c.vaccination_rate >= 0 AND c.new_cases IS NOT NULL AND d.new_deaths IS NOT NULL
    GROUP BY ALL
)
SELECT *, later_deaths / nullif(cases, 0) * 100 AS deaths_per_100_cases FROM bands
"""

HOSPITAL_PRESSURE = f"""
WITH {DAYS_CTE}, occupied AS (
    SELECT d.location, d.date,
           d.hosp_patients / (b.hospital_beds_per_thousand * p.population / 1000) * 100 AS occupancy
    FROM days AS d
    ASOF JOIN (FROM days WHERE population > 0) AS p ON d.location = p.location AND d.date >= p.date
    ASOF JOIN (FROM days WHERE hospital_beds_per_thousand > 0) AS b
        ON d.location = b.location AND d.date >= b.date
    WHERE d.hosp_patients >= 0
)
SELECT location, date_trunc('month', date)::DATE AS month, count(*)::INT AS days,
       (count(*) FILTER (occupancy >= 10))::INT AS strained_days,
       avg(occupancy) AS mean_occupancy, max(occupancy) AS peak_occupancy,
       first(date ORDER BY occupancy DESC, date) AS peak_date
FROM occupied GROUP BY ALL
"""

SPREAD_BATCHED_REPORTS = f"""
WITH {DAYS_CTE}, batches AS (
    SELECT location, date, new_cases,
           (date - lag(date) OVER (PARTITION BY location ORDER BY date))::INT AS covered
    FROM days WHERE new_cases <> 0 QUALIFY covered BETWEEN 2 AND 14 AND new_cases >= 5 * covered
), shares AS (
    SELECT location, date - unnest(range(covered))::INT AS date, new_cases / covered AS share,
           batches.date AS spread_from
    FROM batches
)
SELECT location, date, new_cases AS reported, coalesce(share, new_cases) AS cases, spread_from
FROM days FULL JOIN shares USING (location, date)
"""

REPRODUCTION_ESTIMATES = f"""
WITH {DAYS_CTE}, counted AS (
    FROM days WHERE new_cases >= 0
), densities AS (
    SELECT gap::INT AS gap, pow(gap, pow(4.7 / 2.9, 2) - 1) * exp(-gap * 4.7 / pow(2.9, 2)) AS d
    FROM generate_series(1, 14) AS gaps(gap)
), passed_on AS (
    SELECT location, date + gap AS date, new_cases, d / (SELECT sum(d) FROM densities) AS weight
    FROM counted, densities
), pressures AS (
    SELECT location, date, sum(weight * new_cases) / sum(weight) AS pressure
    FROM passed_on GROUP BY ALL HAVING sum(weight) >= 0.75
), weeks AS (
    SELECT location, date, reproduction_rate, sum(new_cases) OVER seven AS week_cases,
           sum(pressure) OVER seven AS week_pressure, 1 / (9 * (week_cases + 1)) AS v
    FROM counted JOIN pressures USING (location, date) WINDOW seven AS ({_TRAILING_DAYS_WINDOW.format(7)})
)
SELECT location, date, week_cases, (week_cases + 1) / (week_pressure + 0.2) AS estimate,
       estimate * pow(1 - v - 1.959963984540054 * sqrt(v), 3) AS low,
       estimate * pow(1 - v + 1.959963984540054 * sqrt(v), 3) AS high,
       reproduction_rate AS reported
FROM weeks WHERE week_cases >= 12 AND week_pressure >= 12
"""

POLICY_RESPONSES = f"""
WITH {DAYS_CTE}, readings AS (
    SELECT location, date, stringency_index FROM days WHERE stringency_index IS NOT NULL
), rises AS (
    SELECT r.*, direction, max(direction * (r.stringency_index - e.stringency_index)) AS rise
    FROM (VALUES (1), (-1)) AS d(direction), readings AS r
    JOIN readings AS e ON e.location = r.location AND e.date BETWEEN r.date - 7 AND r.date
    GROUP BY ALL
), episodes AS (
    SELECT *, max(date) FILTER (rise < 15) OVER (PARTITION BY location, direction ORDER BY date)
           AS calm_on
    FROM rises QUALIFY rise >= 15
), steps AS (
    SELECT location, min(date) AS date, arg_min(stringency_index, date) AS stringency_index,
           direction * max(rise) AS step
    FROM episodes GROUP BY location, direction, calm_on
), weeks AS (
    SELECT location, date, sum(new_cases) OVER seven AS cases FROM days
    WINDOW seven AS ({_TRAILING_DAYS_WINDOW.format(7)}) QUALIFY count(new_cases) OVER seven = 7
), growths AS (
    SELECT w.location, w.date, w.cases / base.cases AS growth
    FROM weeks AS w JOIN weeks AS base ON base.location = w.location AND base.date = w.date - 7
    WHERE base.cases >= 50 AND w.cases > 0
)
SELECT s.*, a.growth AS growth_before, b.growth AS growth_after
FROM steps AS s
LEFT JOIN growths AS a ON a.location = s.location AND a.date = s.date - 1
LEFT JOIN growths AS b ON b.location = s.location AND b.date = s.date + 21
"""
