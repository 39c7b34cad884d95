"""Parse and validate CSV files stored as rows of ``file_id``, ``line_no`` and ``line``.

A file's header is its first non-blank line, and its data lines are the non-blank ones after that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    min_by,
    nullif,
    size,
    transform,
    when,
    zip_with,
)

from caseledger.functions import csv_text
from caseledger.functions.dates import parse_iso_date
from caseledger.functions.evaluation import evaluate_once
from caseledger.operators.skew import adaptive_lookup
from caseledger.schemas import OBSERVATION, OBSERVATION_FIELDS


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``header_no``, if any, and its ``data_lines`` count."""
    non_blank_line_no = when(~csv_text.is_blank(col("line")), col("line_no"))
    return lines.groupBy("file_id").agg(
        min_by("line", non_blank_line_no).alias("header"),
        F.min(non_blank_line_no).alias("header_no"),
        greatest(count(non_blank_line_no) - 1, lit(0)).alias("data_lines"),
    )


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the data lines of the files in ``headers``, each joined to its file's row.

    ``headers`` holds rows of :func:`extract_file_headers`, at least ``file_id`` and ``header_no``.
    """
    non_blank_lines = lines.filter(~csv_text.is_blank(col("line")))
    joined = adaptive_lookup(non_blank_lines, headers, ["file_id"], spread_by="line_no")
    return joined.filter(col("line_no") > col("header_no"))


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed observation by column position, keeping its ``file_id``."""
    parsed = evaluate_once(csv_text.parse_line(col("line"), OBSERVATION))
    return lines.select("file_id", parsed.alias("parsed")).select("file_id", "parsed.*")


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed observation by column name, keeping its ``file_id``.

    A field uses the first column with its name, or is null if there is none. Repeated headers are
    skipped. Names are resolved once per file, and only files with schema drift are reordered.
    """
    expected = lit(list(OBSERVATION_FIELDS))
    positions = transform(
        expected, lambda name: array_position("names", name).cast("int") - 1
    )
    headers = (
        extract_file_headers(lines)
        .withColumn("names", evaluate_once(csv_text.parse_header(col("header"))))
        .withColumn("positions", when(col("names") != expected, positions))
        .select("file_id", "header", "header_no", "positions")
    )
    line = col("line")
    has_drift = col("positions").isNotNull()
    reordered = csv_text.join_fields(
        transform("positions", lambda pos: get("fields", pos))
    )
    return parse_by_position(
        data_lines(lines, headers)
        .filter(line != col("header"))
        .withColumn(
            "fields", evaluate_once(when(has_drift, csv_text.split_fields(line)))
        )
        .withColumn("line", when(has_drift, reordered).otherwise(line))
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the observation fields by position, ignoring case.

    Adds ``header_fields``, the 1-based ``first_mismatch`` and an ``accepted`` flag to the output
    of :func:`extract_file_headers`.
    """
    names = coalesce(csv_text.parse_header(col("header")), array())
    matches = zip_with(
        names, lit(list(OBSERVATION_FIELDS)), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_pos = array_position(matches, False).cast("int")
    return extract_file_headers(lines).withColumns(
        {
            "header_fields": size(names),
            "first_mismatch": when(mismatch_pos > 0, mismatch_pos),
            "accepted": mismatch_pos == 0,
        }
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate data lines, adding their ``field_count`` and a rejection ``reason``.

    The reason is null for a line that matches the schema. ``bad_field`` names the invalid field.
    """
    line = col("line")
    fields = col("fields")
    bad_number = col("bad_number")
    fields_to_check = when(
        ~csv_text.matches_schema_pattern(line, OBSERVATION), csv_text.split_fields(line)
    )
    field_count = coalesce(array_size(fields), lit(len(OBSERVATION_FIELDS)))
    reason = (
        when(line == col("header"), "repeated_header")
        .when(fields.isNull(), None)
        .when(field_count < len(OBSERVATION_FIELDS), "too_few_fields")
        .when(field_count > len(OBSERVATION_FIELDS), "too_many_fields")
        .when(_parse_date_field(fields).isNull(), "bad_date")
        .when(bad_number.isNotNull(), "bad_number")
    )
    bad_field = when(reason == "bad_date", "date").when(
        reason == "bad_number", bad_number
    )
    return (
        data_lines(
            lines, extract_file_headers(lines).select("file_id", "header", "header_no")
        )
        .withColumn("fields", evaluate_once(fields_to_check))
        .withColumn(
            "bad_number",
            evaluate_once(csv_text.first_invalid_numeric_field(fields, OBSERVATION)),
        )
        .withColumns(
            {"reason": reason, "bad_field": bad_field, "field_count": field_count}
        )
        .select("file_id", "line_no", "reason", "bad_field", "field_count", "line")
    )


def with_location_and_date(lines: DataFrame) -> DataFrame:
    """Add each line's ``location`` and ``date``, read by position, without casting other fields."""
    location = get("fields", OBSERVATION_FIELDS.index("location"))
    return (
        lines.withColumn("fields", evaluate_once(csv_text.split_fields(col("line"))))
        .withColumns(
            {
                "location": nullif(location, lit("")),
                "date": _parse_date_field(col("fields")),
            }
        )
        .drop("fields")
    )


def _parse_date_field(fields: Column) -> Column:
    return parse_iso_date(get(fields, OBSERVATION_FIELDS.index("date")))
