"""DuckDB SQL fragments shared by multiple queries."""

from collections.abc import Iterable

from caseledger.functions.dates import TIME_OF_DAY_PATTERN
from caseledger.schemas import MEASURES, OBSERVATION_FIELDS, ROW_FIELDS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def valid_date(expr: str, allow_time: bool = False) -> str:
    """Build SQL to parse a string expression as a yyyy-MM-dd date, or NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d" + (f"({TIME_OF_DAY_PATTERN})?" if allow_time else "")
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND left({expr}, 4) <> '0000'
        THEN try_cast(left({expr}, 10) AS DATE) END"""


def csv_value(name: str, expr: str) -> str:
    """Build SQL to convert the raw CSV value in ``expr`` to the observation field ``name``."""
    if name == "date":
        return f"{valid_date(expr)} AS date"
    if name in MEASURES:
        return f"try_cast({expr} AS DOUBLE) AS {name}"
    return f"nullif({expr}, '') AS {name}"


def json_text(json_expr: str, name: str) -> str:
    """Build SQL to extract a JSON string field, or NULL for any other type."""
    return f"CASE WHEN json_type({json_expr}, '{name}') = 'VARCHAR' THEN {json_expr} ->> '{name}' END"


def json_integer(json_expr: str, name: str) -> str:
    """Build SQL to extract a JSON integer field, or NULL for any other type."""
    return f"""CASE WHEN json_type({json_expr}, '{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({json_expr} ->> '{name}' AS BIGINT) END"""


def json_number(json_expr: str, name: str, allow_non_finite: bool = False) -> str:
    """Build SQL to extract a numeric JSON field, optionally accepting a quoted NaN or infinity."""
    value_expr = f"({json_expr} ->> '{name}')"
    non_finite_clause = (
        f"OR {value_expr} IN ('NaN', 'Infinity', '-Infinity')"
        if allow_non_finite
        else ""
    )
    return f"""CASE WHEN json_type({json_expr}, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') {non_finite_clause}
        THEN try_cast({value_expr} AS DOUBLE) END"""


def json_object(binary_expr: str) -> str:
    """Build SQL to parse bytes as a UTF-8 JSON object, or NULL if they are not a valid object."""
    json_expr = f"try_cast(try(decode({binary_expr})) AS JSON)"
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {json_expr} END"


def _observation_json_field(name: str) -> str:
    if name == "date":
        return valid_date(json_text("doc", "date"), allow_time=True)
    if name in MEASURES:
        return json_number("doc", name, allow_non_finite=True)
    return f"doc ->> '{name}'"


SINCE_CUTOFF = "date >= DATE '2020-03-01'"
FIELD_NAMES = "[" + format_each("'{0}'", OBSERVATION_FIELDS) + "]"
ROW_COLUMNS = ", ".join(ROW_FIELDS)

MORTALITY_RATE = "total_deaths / nullif(total_cases, 0) * 100"
VACCINATION_RATE = "people_vaccinated / nullif(population - total_deaths, 0) * 100"
_COHORT_RATES = format_each(
    """total_deaths / nullif({0} / 100 * (population - total_deaths), 0) * 100
       AS death_percentage_{0}""",
    ("median_age", "aged_65_older", "aged_70_older"),
)
REPORT_COLUMNS = f"""
    location, date, total_cases, new_cases, total_deaths, new_deaths,
    {MORTALITY_RATE} AS mortality_rate, {_COHORT_RATES},
    total_vaccinations, people_vaccinated, new_vaccinations,
    {VACCINATION_RATE} AS vaccination_rate, population"""

_FINITE_MEASURES = format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", MEASURES)
DAYS_CTE = f"""days AS (
    SELECT continent, location, date, {_FINITE_MEASURES}
    FROM observations WHERE location IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY obs_id DESC) = 1
), report_days AS (
    SELECT *, date_trunc('month', date)::DATE AS month,
           {MORTALITY_RATE} AS mortality_rate, {VACCINATION_RATE} AS vaccination_rate
    FROM days WHERE {SINCE_CUTOFF}
)"""

_COLUMNS_BY_POSITION = ", ".join(
    csv_value(name, f"fields[{position}]")
    for position, name in enumerate(OBSERVATION_FIELDS, 1)
)
CSV_ROWS_CTE = f"""filled AS (
    SELECT *, row_number() OVER file AS place, first_value(line) OVER file AS header,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lake_lines WHERE trim(line, ' ') <> ''
    WINDOW file AS (PARTITION BY file_id ORDER BY line_no)
), csv_rows AS (
    SELECT file_id, {_COLUMNS_BY_POSITION} FROM filled WHERE place > 1
)"""

_COLUMNS_BY_NAME = ", ".join(
    f"{_observation_json_field(name)} AS {name}" for name in OBSERVATION_FIELDS
)
MESSAGES_CTE = f"""parsed AS (
    SELECT *, {json_object("value")} AS doc FROM topic_messages
), decoded AS (
    SELECT *, {_COLUMNS_BY_NAME} FROM parsed
), located AS (
    SELECT * FROM decoded
    WHERE topic = 'covid' AND json_type(doc, 'location') = 'VARCHAR' AND date IS NOT NULL
)"""


def envelope_image(image_field: str) -> str:
    """Build SQL to extract the typed ``before`` or ``after`` row image from ``envelopes``."""
    image_expr = f"(doc -> '{image_field}')"
    numeric_fields = ", ".join(
        f"{name} := {json_number(image_expr, name)}"
        for name in ("total_cases", "total_deaths", "population", "people_vaccinated")
    )
    return f"""CASE WHEN status = 'ok' AND json_type({image_expr}) = 'OBJECT' THEN struct_pack(
        location := {json_text(image_expr, "location")},
        date := {valid_date(json_text(image_expr, "date"))}, {numeric_fields}) END"""


ENVELOPES_CTE = f"""outer_objects AS (
    SELECT *, {json_object("value")} AS whole, {json_object("key")} AS key_doc FROM change_messages
), unwrapped AS (
    SELECT *, CASE WHEN json_type(whole, 'payload') = 'OBJECT' THEN whole -> 'payload'
                   ELSE whole END AS doc
    FROM outer_objects
), envelopes AS (
    SELECT *, {json_integer("key_doc", "row_id")} AS row_id, {json_integer("doc", "seq")} AS seq,
           {json_text("doc", "source_table")} AS source_table, {json_text("doc", "op")} AS op,
           CASE WHEN value IS NULL THEN 'tombstone'
                WHEN doc IS NULL THEN 'malformed'
                WHEN row_id IS NOT NULL AND seq IS NOT NULL AND op IN ('c', 'u', 'd') THEN 'ok'
                ELSE 'incomplete' END AS status
    FROM unwrapped
)"""
