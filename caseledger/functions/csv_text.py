"""Parse and validate CSV lines. Fields are comma-separated, optionally quoted and never trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    from_csv,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from caseledger.functions.dates import valid_date_or_null
from caseledger.functions.evaluation import with_value
from caseledger.functions.numbers import is_finite
from caseledger.schemas import DATE, DOUBLE

# Options for Spark's CSV parser: quotes are escaped by doubling, and dates must be yyyy-MM-dd.
CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Detects type suffixes and hexadecimal, which Java's number parser (and so Spark's) accepts.
# Match the letter first because it is rarer, then look behind for the digit.
_JAVA_NUMBER_PATTERN = r"[dDfFxX](?<=[\d.].)"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Values known to be valid without parsing: empty or short numbers, and dates on days 1 to 28.
_FAST_PATH_PATTERNS = {
    DOUBLE: r"(?:-?\d{1,30}+(?:\.\d++)?)?+",
    DATE: r"[1-9]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])",
}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line) == ""


def parse_line(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct by position; empty, missing or unparsable fields become null."""
    numeric_mask = "".join("n" if field.dataType == DOUBLE else "-" for field in schema)

    def nullify_java_number(text: Column, index: Column) -> Column:
        is_numeric = substring(lit(numeric_mask), index + 1, 1) == "n"
        return when(~(is_numeric & text.rlike(_JAVA_NUMBER_PATTERN)), text)

    def nullify_invalid_dates(parsed: Column) -> Column:
        """Set out-of-range dates to null, since Spark accepts signed and five-digit years."""
        for name in (field.name for field in schema if field.dataType == DATE):
            valid_date = valid_date_or_null(parsed[name])
            is_unchanged = valid_date.eqNullSafe(parsed[name])
            parsed = when(is_unchanged, parsed).otherwise(
                parsed.withField(name, valid_date)
            )
        return parsed

    sanitized_line = join_fields(transform(split_fields(line), nullify_java_number))
    line = when(line.rlike(_JAVA_NUMBER_PATTERN), sanitized_line).otherwise(line)
    return with_value(
        from_csv(line, schema.simpleString(), CSV_OPTIONS), nullify_invalid_dates
    )


def split_fields(line: Column) -> Column:
    """Split a line into a variable-length array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a quoted CSV line, writing nulls as empty fields."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', ""), lit('"'))


def parse_header(header: Column) -> Column:
    """Parse a header line into column names, lowercasing ASCII letters only."""
    return split_fields(translate(header, _ASCII_UPPER, _ASCII_UPPER.lower()))


def matches_schema_pattern(line: Column, schema: StructType) -> Column:
    """Return whether a line matches the schema's fast-path regex.

    Nearly all lines match; the rest need full validation.
    """
    pattern = ",".join(
        _FAST_PATH_PATTERNS.get(field.dataType, f"(?>{_FIELD_PATTERN})")
        for field in schema
    )
    return line.rlike(rf"\A{pattern}\z")


def first_invalid_numeric_field(fields: Column, schema: StructType) -> Column:
    """Return the name of the first double field that is neither empty nor a finite decimal."""
    names = [field.name if field.dataType == DOUBLE else None for field in schema]

    def name_if_invalid(text: Column, name: Column) -> Column:
        is_decimal = text.rlike(_DECIMAL_PATTERN) & is_finite(text.try_cast("double"))
        return when((text != "") & ~is_decimal, name)

    return get(array_compact(zip_with(fields, lit(names), name_if_invalid)), 0)
