"""Lenient parsing of observation messages quarantined by the strict parser.

Only unambiguous errors are repaired. Truncated payloads stay in quarantine, because a partial
observation would be treated as a revision that sets the missing fields to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    decode,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import MapType

from caseledger.functions.dates import parse_iso_date
from caseledger.functions.evaluation import evaluate_once
from caseledger.functions.json_text import parse_object
from caseledger.operators.messages import PRECEDENCE_COLUMNS
from caseledger.schemas import OBSERVATION, OBSERVATION_FIELDS, STRING

_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_EPOCH_DAYS_PATTERN = r"\A\d{5}\z"
# Matches a two-, three- or four-byte UTF-8 sequence decoded as Latin-1 (mojibake).
_UTF8_SEQUENCE_PATTERN = (
    r"[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"
)


def repair_observations(messages: DataFrame) -> DataFrame:
    """Return recoverable observations with their precedence columns, ``item_no`` and ``repairs``.

    ``repairs`` is a comma-separated list of the repairs applied:

    - ``re_encoded``: the bytes were Latin-1 rather than UTF-8, and not a mixture of both;
    - ``unwrapped``: the observation was an element of a JSON array;
    - ``renamed``: a field name was in the wrong case;
    - ``redated``: the date was day-first, or a count of days since the Unix epoch.

    Quoted numbers are cast to numbers. A repaired date is accepted only if it is no later than the
    day after the message was sent, which allows for time zone differences.
    """
    lowercase_names = col("names")
    raw_date = _field_text("date")
    iso_date = parse_iso_date(raw_date, allow_time=True)
    fallback_date = _normalise_date(raw_date)
    is_plausible_date = fallback_date <= date_add(col("sent_at").cast("date"), 1)
    renamed_fields = array_except(lowercase_names, map_keys("members"))
    repair_flags = {
        "re_encoded": col("re_encoded"),
        "unwrapped": col("unwrapped"),
        "renamed": arrays_overlap(renamed_fields, lit(list(OBSERVATION_FIELDS))),
        "redated": iso_date.isNull(),
    }
    field_exprs = {
        field.name: _field_text(field.name).try_cast(field.dataType)
        for field in OBSERVATION
    }
    field_exprs["date"] = coalesce(iso_date, when(is_plausible_date, fallback_date))
    repaired_df = _explode_json_objects(messages).select(
        *PRECEDENCE_COLUMNS,
        "item_no",
        concat_ws(
            ",", *(when(flag, name) for name, flag in repair_flags.items())
        ).alias("repairs"),
        *(value.alias(name) for name, value in field_exprs.items()),
    )
    return repaired_df.dropna(subset="date")


def _explode_json_objects(messages: DataFrame) -> DataFrame:
    """Return one row per JSON object, with raw observation fields in ``texts`` in schema order."""
    utf8 = try_validate_utf8(col("value").cast("string"))
    latin1 = decode("value", "ISO-8859-1")
    text = col("text")
    items = when(col("unwrapped"), from_json(text, "array<string>")).otherwise(
        array(text)
    )
    members = parse_object(col("item"), MapType(STRING, STRING))["body"]

    def get_raw_value(field_name: Column) -> Column:
        return get(
            map_values("members"), array_position("names", field_name).cast("int") - 1
        )

    return (
        messages.withColumn("re_encoded", utf8.isNull())
        .withColumn(
            "text", coalesce(utf8, when(~latin1.rlike(_UTF8_SEQUENCE_PATTERN), latin1))
        )
        .withColumn("unwrapped", text.rlike(r"\A\s*\["))
        .select("*", posexplode(items).alias("item_no", "item"))
        .withColumn("members", evaluate_once(members))
        .dropna(subset="members")
        .withColumn("names", evaluate_once(transform(map_keys("members"), lower)))
        .withColumn(
            "texts",
            evaluate_once(transform(lit(list(OBSERVATION_FIELDS)), get_raw_value)),
        )
    )


def _field_text(name: str) -> Column:
    return col("texts")[OBSERVATION_FIELDS.index(name)]


def _normalise_date(raw_date: Column) -> Column:
    epoch_days_date = date_from_unix_date(raw_date.try_cast("int"))
    day_first_date = parse_iso_date(
        regexp_replace(raw_date, _DAY_FIRST_PATTERN, "$3-$2-$1")
    )
    return when(raw_date.rlike(_EPOCH_DAYS_PATTERN), epoch_days_date).otherwise(
        day_first_date
    )
