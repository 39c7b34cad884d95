"""Serialise rows to JSON messages and deserialise messages to rows."""

from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from caseledger import schemas
from caseledger.defaults import REPORT_CUTOFF
from caseledger.functions.dates import parse_iso_date
from caseledger.functions.evaluation import evaluate_once
from caseledger.functions.json_text import parse_object, string_or_null, decode_utf8
from caseledger.functions.numbers import finite_or_null, zero_if_null

POSITION_COLUMNS = ("partition_no", "offset_no")

# Deduplication order: among messages for the same record, the greatest by these columns is kept.
PRECEDENCE_COLUMNS = ("sent_at", *POSITION_COLUMNS)

QUARANTINE_OUTCOMES = ("empty", "malformed", "bad_date")

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def value_bytes() -> Column:
    """Return the size of the message value in bytes, or zero if it is null."""
    return zero_if_null(octet_length("value")).cast("long")


def message_text(messages: DataFrame, with_key: bool = False) -> DataFrame:
    """Decode each message's value, and optionally its key, as text and drop the broker metadata."""
    columns = ("key", "value") if with_key else ("value",)
    return messages.select(*(decode_utf8(col(name)).alias(name) for name in columns))


def flatten(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    return df.select(
        *(f"{name}.*" if name == struct_col else name for name in df.columns)
    )


def encode_headers(headers: dict[str, Column]) -> Column:
    """Build a message's ``headers`` map column, casting every value to a string."""
    keys_and_values = chain(
        *((lit(name), value.cast("string")) for name, value in headers.items())
    )
    return create_map(*keys_and_values).cast("map<string, string>").alias("headers")


def decode_headers(schema: StructType) -> list[Column]:
    """Extract the headers in ``schema`` as typed columns; the inverse of :func:`encode_headers`."""
    headers = col("headers")
    return [
        headers[field.name].cast(field.dataType).alias(field.name) for field in schema
    ]


def restore_original_precedence(messages: DataFrame) -> DataFrame:
    """Restore the original :data:`PRECEDENCE_COLUMNS` of repaired messages from their headers.

    Otherwise a repaired message would supersede every revision sent since the original.
    """
    if "headers" not in messages.columns:
        return messages
    repair_headers = when(col("headers")["repairs"].isNotNull(), col("headers"))
    field_types = schemas.get_field_types(schemas.MESSAGE, PRECEDENCE_COLUMNS)
    return messages.withColumns(
        {
            name: coalesce(repair_headers[name].try_cast(dtype), name)
            for name, dtype in field_types.items()
        }
    )


def encode_json(
    df: DataFrame,
    topic: str | Column,
    key: Sequence[str] = (),
    value: Sequence[str] | None = None,
    headers: dict[str, Column] | None = None,
    order: str | None = None,
) -> DataFrame:
    """Encode each row as a message whose value is a JSON object of the non-null ``value`` columns.

    By default the value includes every column and the message has no key. If ``order`` names a
    column, the broker keeps each key's messages ordered by that column.
    """
    key_struct = struct(*key) if key else None
    message_cols = json_message(
        topic, key_struct, struct(*value or ["*"]), headers or {}
    )
    return df.select(
        *message_cols, *([col(order).alias(schemas.MESSAGE_ORDER)] if order else [])
    )


def json_message(
    topic: str | Column, key: Column | None, value: Column, headers: dict[str, Column]
) -> list[Column]:
    """Build message columns, serialising the value struct and optional key struct as JSON."""
    key_json = lit(None) if key is None else to_json(key, _JSON_OPTIONS)
    return [
        lit(topic).alias("topic"),
        key_json.cast("binary").alias("key"),
        to_json(value, _JSON_OPTIONS).cast("binary").alias("value"),
        encode_headers(headers),
    ]


def decode_json(
    messages: DataFrame,
    schema: StructType,
    keep: Sequence[str | Column] = (),
    key_schema: StructType | None = None,
) -> DataFrame:
    """Decode :func:`encode_json` messages into the ``keep`` columns, then key and value fields."""
    column_schemas = (
        {"key": key_schema, "value": schema} if key_schema else {"value": schema}
    )
    decoded_df = messages.select(
        *keep,
        *(
            from_json(col(name).cast("string"), column_schema, _JSON_OPTIONS).alias(
                f"_{name}"
            )
            for name, column_schema in column_schemas.items()
        ),
    )
    for name in column_schemas:
        decoded_df = flatten(decoded_df, f"_{name}")
    return decoded_df


def inspect_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return each published message's topic, key, JSON member count and decoded value fields."""
    member_count = size(json_object_keys(col("value").cast("string")))
    key = decode_utf8(col("key")).alias("message_key")
    return decode_json(
        messages, schema, ["topic", key, member_count.alias("member_count")]
    )


def _with_parsed_value(messages: DataFrame, schema: StructType) -> DataFrame:
    return messages.withColumn(
        "parsed", evaluate_once(parse_object(col("value"), schema))
    )


def _parse_observations(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    wire_types = schemas.get_field_types(schemas.observation_schema(fields)) | {
        "date": schemas.STRING
    }
    parsed_df = _with_parsed_value(messages, schemas.build_schema(**wire_types))
    flattened_df = flatten(parsed_df.withColumn("body", col("parsed.body")), "body")
    return flattened_df.withColumn("date", parse_iso_date(col("date"), allow_time=True))


def decode_observations(
    messages: DataFrame,
    fields: Sequence[str] = schemas.OBSERVATION_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse message values into observation fields by case-sensitive name; no message is dropped.

    Missing or mistyped fields become null, and a value that is not a well-formed JSON object yields
    all nulls. Only the requested ``fields`` are converted, so request just the ones you need.
    """
    return _parse_observations(messages, fields).select(*keep, *fields)


def classify_observations(
    messages: DataFrame, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Add the parsed report inputs and an ingestion ``outcome`` to each message.

    The outcome is one of :data:`QUARANTINE_OUTCOMES`, ``before_cutoff``, ``loaded_with_nulls``
    (a measure had the wrong type) or ``loaded``.
    """
    parsed = col("parsed")
    outcome = (
        when(value_bytes() == 0, "empty")
        .when(parsed["body"].isNull(), "malformed")
        .when(col("date").isNull(), "bad_date")
        .when(col("date") < lit(cutoff), "before_cutoff")
        .when(parsed["mistyped"], "loaded_with_nulls")
        .otherwise("loaded")
    )
    parsed_df = _parse_observations(messages, ("location", "date", *schemas.MEASURES))
    return parsed_df.select(
        *messages.columns, outcome.alias("outcome"), *schemas.ROW_FIELDS
    )


def decode_keyed_observations(
    messages: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Decode messages with a location and a valid date, keeping their :data:`PRECEDENCE_COLUMNS`.

    The requested measures are null unless they are finite JSON numbers.
    """
    schema = schemas.build_schema(
        location=schemas.VARIANT,
        date=schemas.STRING,
        **dict.fromkeys(measures, schemas.DOUBLE),
    )
    body = col("parsed.body")
    decoded_df = _with_parsed_value(messages, schema).select(
        *PRECEDENCE_COLUMNS,
        string_or_null(body["location"]).alias("location"),
        parse_iso_date(body["date"], allow_time=True).alias("date"),
        *(finite_or_null(body[name]).alias(name) for name in measures),
    )
    return decoded_df.dropna(subset=["location", "date"])
