"""Relational tables stored in a JDBC database or a Parquet warehouse."""

import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StructType

from caseledger.files import Folder
from caseledger.functions.evaluation import any_of
from caseledger.functions.numbers import finite_or_null, is_finite
from caseledger.schemas import DATE, DOUBLE
from caseledger.sources.tables import create_empty_df

CONNECTIONS = 16

# Databases whose double columns reject NaN and infinity. PostgreSQL accepts them.
_FINITE_ONLY_URL_PREFIXES = (
    "jdbc:derby:",
    "jdbc:db2:",
    "jdbc:mysql:",
    "jdbc:mariadb:",
    "jdbc:sqlserver:",
)
_SPECIAL_VALUES_COLUMN = "special_values"

# SQLSTATE codes for "index already exists" in PostgreSQL, Derby and the ODBC standard.
_INDEX_EXISTS_SQL_STATES = ("42P07", "X0Y32", "42S11")
# SQLSTATE codes for "table not found" in Derby, Db2, MySQL and SQL Server.
_TABLE_MISSING_SQL_STATES = ("42X05", "42704", "42S02", "S0002")

# A row filter that maps integer columns to inclusive (lower, upper) bounds.
ColumnRanges = Mapping[str, tuple[int, int]]


class Database(Protocol):
    """Interface for creating, appending to and reading named tables."""

    def create(
        self, table: str, schema: StructType, unique: Sequence[str] = ()
    ) -> None:
        """Create a table if it does not exist, with the ``unique`` columns as its unique key."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, creating the table if it does not exist."""

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table with its stored schema, range-partitioned on a numeric or date column.

        ``split_by`` defaults to the first date column, falling back to the first numeric column.
        Without a partition column of either type, the table is read as a single partition.
        """

    def read_spans(self, table: str, ranges: Sequence[ColumnRanges]) -> DataFrame:
        """Read only the rows in the given ranges, which must not overlap."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database accessed by at most ``connections`` concurrent tasks.

    ``properties`` holds the credentials and any Spark JDBC options. If the database cannot store
    NaN, infinity or negative zero, tables created by this class encode those values in an extra
    column, and :meth:`read` restores them. Existing tables without that column are not altered,
    and NaN and infinity are written to them as null.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS

    def create(
        self, table: str, schema: StructType, unique: Sequence[str] = ()
    ) -> None:
        self.append(create_empty_df(self.spark, schema), table)
        if unique:
            self._create_unique_index(table, unique)

    def append(self, df: DataFrame, table: str) -> None:
        if self.url.startswith(_FINITE_ONLY_URL_PREFIXES):
            can_encode = self._keeps_special_values(table)
            df = _encode_special_values(df) if can_encode else _nullify_non_finite(df)
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        # Repartition explicitly, or Spark would coalesce and limit upstream parallelism too.
        repartitioned_df = df.repartition(int(options["numPartitions"]))
        repartitioned_df.write.jdbc(self.url, table, mode="append", properties=options)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        schema = self._scan(table).schema
        date_cols = [column.name for column in schema if column.dataType == DATE]
        numeric_cols = [
            column.name for column in schema if isinstance(column.dataType, NumericType)
        ]
        split_by = split_by or next(iter(date_cols + numeric_cols), None)
        if split_by in date_cols:
            predicates = self._date_ranges(table, split_by, numeric_cols)
        elif split_by in numeric_cols:
            predicates = self._number_ranges(
                table, [split_by], "1 = 1", self.connections
            )
        else:
            predicates = []
        return _decode_special_values(self._scan(table, predicates))

    def read_spans(self, table: str, ranges: Sequence[ColumnRanges]) -> DataFrame:
        def build_predicate(column_ranges: ColumnRanges) -> str:
            return " AND ".join(
                f"{self._quoted(name)} BETWEEN {low:d} AND {high:d}"
                for name, (low, high) in column_ranges.items()
            )

        return _decode_special_values(
            self._scan(table, list(map(build_predicate, ranges)) or ["1 = 0"])
        )

    def _keeps_special_values(self, table: str) -> bool:
        try:
            return _SPECIAL_VALUES_COLUMN in self._scan(table).columns
        except Py4JJavaError as error:
            if _get_sql_state(self.spark, error) not in _TABLE_MISSING_SQL_STATES:
                raise
            return True

    def _scan(self, table: str, predicates: Sequence[str] = ()) -> DataFrame:
        # Without a fetch size, some JDBC drivers buffer a task's entire result set in memory.
        options = {"fetchsize": "10000", **self.properties}
        jdbc_predicates = list(predicates) or None
        df = self.spark.read.jdbc(
            self.url, table, predicates=jdbc_predicates, properties=options
        )
        return (
            df.coalesce(self.connections) if len(predicates) > self.connections else df
        )

    def _quoted(self, name: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(name)

    def _date_ranges(
        self, table: str, column: str, numeric_cols: Sequence[str]
    ) -> list[str]:
        """Build predicates that partition a table into date ranges with similar row counts.

        Equal-width ranges would be skewed by a seasonal peak or a mistyped year. Daily row counts
        are computed in the database, so only one row per date is collected. Any date, including
        null, that exceeds the target partition size is split further on a numeric column.
        """
        date_col = self._quoted(column)
        count_query = (
            f"SELECT {date_col}, COUNT(*) AS tally FROM {table} GROUP BY {date_col}"
        )
        daily_counts = dict(self._scan(f"({count_query}) tallies").collect())
        target_rows = sum(daily_counts.values()) / self.connections
        skewed_days = {
            day: count
            for day, count in daily_counts.items()
            if count > max(target_rows, 1)
        }
        predicates = []
        for day, count in skewed_days.items():
            day_filter = (
                f"{date_col} IS NULL"
                if day is None
                else f"{date_col} = {_date_literal(day)}"
            )
            predicates += self._number_ranges(
                table, numeric_cols, day_filter, math.ceil(count / target_rows)
            )

        remaining_counts = sorted(
            (day, daily_counts[day])
            for day in daily_counts.keys() - {None, *skewed_days}
        )
        bounds = _compute_partition_bounds(
            remaining_counts, max(self.connections - len(predicates), 1)
        )
        exclude_skewed = "".join(
            f" AND {date_col} <> {_date_literal(day)}" for day in skewed_days if day
        )
        first, *rest = (
            pred + exclude_skewed
            for pred in _build_range_predicates(
                date_col, list(map(_date_literal, bounds))
            )
        )
        return [
            first if None in skewed_days else f"{date_col} IS NULL OR {first}",
            *rest,
            *predicates,
        ]

    def _number_ranges(
        self, table: str, columns: Sequence[str], base_filter: str, num_partitions: int
    ) -> list[str]:
        """Split ``base_filter`` into equal-width ranges on the first non-constant column."""
        for column in map(self._quoted, columns):
            min_max_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table} WHERE {base_filter}"
            low, high = self._scan(f"({min_max_query}) ends").first()
            if low is not None and 0 < float(high - low) < math.inf:
                bounds = [
                    float(low + (high - low) / num_partitions * i)
                    for i in range(1, num_partitions)
                ]
                first, *rest = _build_range_predicates(
                    column, [f"{bound:.17E}" for bound in bounds]
                )
                predicates = [f"{column} IS NULL OR {first}", *rest]
                return [f"{base_filter} AND ({pred})" for pred in predicates]
        return [base_filter]

    def _create_unique_index(self, table: str, columns: Sequence[str]) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        index_name = f"{table.rpartition('.')[2]}_key"
        column_list = ", ".join(map(self._quoted, columns))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            try:
                statement = connection.createStatement()
                statement.execute(
                    f"CREATE UNIQUE INDEX {index_name} ON {table} ({column_list})"
                )
            except Py4JJavaError as error:
                if _get_sql_state(self.spark, error) not in _INDEX_EXISTS_SQL_STATES:
                    raise


def _get_sql_state(spark: SparkSession, error: Py4JJavaError) -> str | None:
    sql_exception_class = spark._jvm.java.lang.Class.forName("java.sql.SQLException")
    cause = error.java_exception
    while cause is not None and not sql_exception_class.isInstance(cause):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()


def _date_literal(day: date) -> str:
    return f"{{d '{day}'}}"


def _build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build disjoint predicates covering all non-null values, given ascending boundary literals."""
    if not bounds:
        return [f"{column} IS NOT NULL"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]


def _compute_partition_bounds(
    daily_counts: Sequence[tuple[date, int]], num_partitions: int
) -> list[date]:
    """Return the start date of each partition after the first, given row counts sorted by date."""
    target_rows = sum(count for _, count in daily_counts) / num_partitions
    bounds, partition_rows = [], 0
    for day, count in daily_counts:
        if partition_rows >= target_rows:
            bounds.append(day)
            partition_rows = 0
        partition_rows += count
    return bounds


def _get_double_columns(df: DataFrame) -> list[str]:
    return [column.name for column in df.schema if column.dataType == DOUBLE]


def _is_special(value: Column) -> Column:
    is_negative_zero = (value == 0) & (F.pow(value, -1) < 0)
    return ~is_finite(value) | is_negative_zero


def _encode_special_values(df: DataFrame) -> DataFrame:
    special_flags = {name: _is_special(col(name)) for name in _get_double_columns(df)}
    if not special_flags:
        return df
    special_values = struct(
        *(when(flag, col(name)).alias(name) for name, flag in special_flags.items())
    )
    any_special = greatest(lit(False), *special_flags.values())
    sanitized_cols = {
        name: when(~flag, col(name)) for name, flag in special_flags.items()
    }
    return df.withColumns(
        {
            **sanitized_cols,
            _SPECIAL_VALUES_COLUMN: when(any_special, to_json(special_values)),
        }
    )


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(col(name)) for name in _get_double_columns(df)}
    )


def _decode_special_values(df: DataFrame) -> DataFrame:
    if _SPECIAL_VALUES_COLUMN not in df.columns:
        return df
    json_schema = df.select(_get_double_columns(df)).schema
    parsed_df = df.withColumn(
        _SPECIAL_VALUES_COLUMN, from_json(_SPECIAL_VALUES_COLUMN, json_schema)
    )
    restored_cols = {
        name: coalesce(name, col(_SPECIAL_VALUES_COLUMN)[name])
        for name in _get_double_columns(df)
    }
    return parsed_df.withColumns(restored_cols).drop(_SPECIAL_VALUES_COLUMN)


class ParquetWarehouse:
    """Tables stored as Parquet folders, for data too large for a single database server.

    Spark commits each task's output once, so no unique index is needed to guard against task
    retries. Files are read in parallel without a partition column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)

    def create(
        self, table: str, schema: StructType, unique: Sequence[str] = ()
    ) -> None:
        if not (self._root / table).names():
            self.append(create_empty_df(self.spark, schema), table)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet((self._root / table).path)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        return self.spark.read.parquet((self._root / table).path)

    def read_spans(self, table: str, ranges: Sequence[ColumnRanges]) -> DataFrame:
        def build_predicate(column_ranges: ColumnRanges) -> Column:
            return reduce(
                and_,
                (col(name).between(*bounds) for name, bounds in column_ranges.items()),
            )

        return self.read(table).filter(any_of(list(map(build_predicate, ranges))))


def embedded_database(spark: SparkSession, path: str) -> JdbcDatabase:
    """Return a Derby database embedded in a local session's JVM, inaccessible to other processes."""
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.method") is None:
        # Errors reach Spark as exceptions, so disable Derby's log file in the working directory.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    return JdbcDatabase(spark, f"jdbc:derby:{path};create=true", connections=4)
