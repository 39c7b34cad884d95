"""Typed replica tables whose schemas are inferred from the JSON change feed."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode_outer, map_from_arrays, transform, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, DecimalType

from caseledger.files import sanitize_name
from caseledger.functions.dates import parse_iso_date
from caseledger.functions.evaluation import evaluate_once
from caseledger.functions.json_text import (
    member_name,
    member_text,
    member_type,
    members,
)
from caseledger.operators.change_messages import open_envelopes
from caseledger.operators.changes import ROW_KEY, is_delete, drop_deleted
from caseledger.operators.messages import POSITION_COLUMNS
from caseledger.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MESSAGE,
    ROW_STATE,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import KeyedTable, create_empty_df
from caseledger.streaming.control import cached, write_batches

# A feed with more columns than this uses JSON keys as data, which does not fit a table schema.
MAX_COLUMNS = 10_000

# JSON can only encode these numbers as strings; they must not widen their column to string.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

# A column gets the first type that covers all its observed value kinds, falling back to string.
_TYPE_INFERENCE_RULES = (
    (BOOLEAN, {"boolean"}),
    (DATE, {"date"}),
    (LONG, {"53 bits", "64 bits"}),
    (DecimalType(38, 0), {"53 bits", "64 bits", "38 digits"}),
    (DOUBLE, {"53 bits", "fraction"}),
)

_METADATA_SCHEMA = build_schema(
    source_table=STRING,
    row_id=LONG,
    **get_field_types(ROW_STATE),
    **get_field_types(MESSAGE, POSITION_COLUMNS),
)
_OBSERVED_FIELD_SCHEMA = build_schema(source_table=STRING, member=STRING, kind=STRING)


class EvolvingReplicas:
    """One typed replica per source table, with a column for every observed JSON field.

    Values are stored as raw strings and cast on read to a type inferred from all value kinds
    observed so far. Adding a field or widening a type therefore needs no rewrite, no precision
    is lost, and arrival order has no effect. Objects and arrays remain JSON strings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._sightings = KeyedTable(
            spark,
            f"{path}/sightings",
            _OBSERVED_FIELD_SCHEMA,
            _OBSERVED_FIELD_SCHEMA.names,
        )

    def update(self, states_df: DataFrame, token: str) -> None:
        """Upsert row states whose ``members`` column holds the fields of the ``after`` image."""
        raw_values = map_from_arrays(
            *(transform("members", f) for f in (member_name, member_text))
        )
        with cached(states_df), cached(_sightings(states_df)) as observed_fields_df:
            self._sightings.merge(observed_fields_df, token)
            kinds_by_table = self._kinds()
            for table in {
                row.source_table for row in _collect_observed_fields(observed_fields_df)
            }:
                updates_df = (
                    states_df.filter(col("source_table") == table)
                    .withColumn("_texts", evaluate_once(raw_values))
                    .withColumns(
                        {
                            _to_column_name(name): col("_texts")[name]
                            for name in kinds_by_table[table]
                        }
                    )
                )
                self._replica(table, kinds_by_table[table]).merge(updates_df, token)

    def read(self, table: str) -> DataFrame:
        """Return the current rows of one replica, cast to their inferred types."""
        return self._typed([table], self._kinds()[table])

    def read_all(self) -> DataFrame:
        """Return the union of all replicas using their merged schema."""
        kinds_by_table = self._kinds()
        merged_kinds = defaultdict(set)
        for kinds_by_field in kinds_by_table.values():
            for name, kinds in kinds_by_field.items():
                merged_kinds[name] |= kinds
        return self._typed(list(kinds_by_table), merged_kinds)

    def _kinds(self) -> dict[str, dict[str, set[str]]]:
        """Return the observed non-null value kinds, keyed by table and field name."""
        kinds_by_table = defaultdict(dict)
        for table, name, kind in _collect_observed_fields(self._sightings.read()):
            kinds_by_field = kinds_by_table[table]
            if name is not None:
                kinds_by_field.setdefault(name, set()).update({kind} - {None})
        return kinds_by_table

    def _replica(self, table: str, kinds_by_field: dict[str, set[str]]) -> KeyedTable:
        schema = build_schema(
            **get_field_types(_METADATA_SCHEMA),
            **dict.fromkeys(map(_to_column_name, kinds_by_field), STRING),
        )
        path = f"{self._path}/tables/{sanitize_name(table)}"
        return KeyedTable(
            self._spark, path, schema, ROW_KEY, order=["last_seq", *POSITION_COLUMNS]
        )

    def _typed(
        self, tables: list[str], kinds_by_field: dict[str, set[str]]
    ) -> DataFrame:
        replica_dfs = [self._replica(table, kinds_by_field).read() for table in tables]
        states_df = reduce(
            DataFrame.union,
            replica_dfs or [create_empty_df(self._spark, _METADATA_SCHEMA)],
        )
        columns = [
            col(_to_column_name(name)).cast(_infer_type(kinds_by_field[name]))
            for name in sorted(kinds_by_field)
        ]
        return drop_deleted(states_df).select(
            "source_table", "row_id", "last_seq", *columns
        )


def maintain_evolving_replicas(
    messages: DataFrame,
    replicas: EvolvingReplicas,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each valid change message to its source table's replica."""
    changes_df = open_envelopes(messages, after=STRING).dropna(subset="source_table")
    states_df = changes_df.select(
        "source_table",
        "row_id",
        is_delete().alias("deleted"),
        col("seq").alias("last_seq"),
        *POSITION_COLUMNS,
        members(when(~is_delete(), col("after"))).alias("members"),
    )
    return write_batches(states_df, replicas.update, checkpoint, interval)


def _sightings(states_df: DataFrame) -> DataFrame:
    """Return the distinct value kinds observed per table and field; null values have a null kind."""
    member = col("member")
    json_type = member_type(member)
    raw_value = member_text(member)
    numeric_kind = (
        when(~raw_value.rlike(r"\A-?\d+\z"), "fraction")
        .when(raw_value.try_cast("long").between(-(2**53), 2**53), "53 bits")
        .when(raw_value.try_cast("long").isNotNull(), "64 bits")
        .when(raw_value.rlike(r"\A-?\d{1,38}\z"), "38 digits")
        .otherwise("text")
    )
    kind = (
        when(json_type == "number", numeric_kind)
        .when(raw_value.isin(*_NON_FINITE), "fraction")
        .when(json_type == "boolean", "boolean")
        .when(parse_iso_date(raw_value).isNotNull(), "date")
        .when(json_type != "null", "text")
    )
    return (
        states_df.withColumn("member", explode_outer("members"))
        .select("source_table", member_name(member).alias("member"), kind.alias("kind"))
        .distinct()
    )


def _collect_observed_fields(observed_fields_df: DataFrame) -> list[Row]:
    rows = observed_fields_df.select(_OBSERVED_FIELD_SCHEMA.names).take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"the feed shows more than {MAX_COLUMNS} distinct columns and types"
        )
    return rows


def _infer_type(kinds: set[str]) -> DataType:
    return next(
        (
            data_type
            for data_type, supported_kinds in _TYPE_INFERENCE_RULES
            if kinds and kinds <= supported_kinds
        ),
        STRING,
    )


def _to_column_name(member: str) -> str:
    return sanitize_name(member, reserved=_METADATA_SCHEMA.names)
