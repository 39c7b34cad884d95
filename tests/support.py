"""Helpers to build small inputs and to compare results."""

import importlib
import io
import json
import math
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caseledger.schemas import LOADED_OBSERVATION, OBSERVATION_FIELDS
from caseledger.sources.dataset import TABLE_SCHEMAS

HEADER = ",".join(OBSERVATION_FIELDS)
NOON = datetime(2021, 7, 2, 12)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(folder, **tables):
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def day_of_2021(day):
    """Return the date for a 1-based day of the year 2021."""
    return date(2020, 12, 31) + timedelta(day)


def loads(spark, *observations):
    """Create a DataFrame of observations from (day, fields) pairs, given in load order.

    All rows default to the same location.
    """
    rows = [
        {
            "obs_id": obs_id,
            "location": "Alba",
            "date": day_of_2021(day),
            "loaded_at": NOON,
            **fields,
        }
        for obs_id, (day, fields) in enumerate(observations)
    ]
    return make_df(spark, LOADED_OBSERVATION, rows)


def csv_line(location, **fields):
    record = {"location": location, "date": "2021-01-02", **fields}
    return ",".join(record.get(name, "") for name in OBSERVATION_FIELDS)


def write_landing_file(base_dir, filename, *lines):
    """Write a file to the landing folder under ``base_dir`` and return the folder path."""
    folder = base_dir / "landing"
    folder.mkdir(exist_ok=True)
    (folder / filename).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def make_message(offset, value, **overrides):
    """Build a topic message from a bytes, string or dict value."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "topic": "covid",
        "partition_no": 0,
        "offset_no": offset,
        "sent_at": NOON + timedelta(seconds=offset),
        "value": value.encode() if isinstance(value, str) else value,
        **overrides,
    }


def make_row_change(seq, row_id, op, after=None, **overrides):
    return {
        "seq": seq,
        "tx_id": seq,
        "source_table": "covid_data",
        "row_id": row_id,
        "op": op,
        "ts": NOON + timedelta(seconds=seq),
        "after": after,
        **overrides,
    }


class FileStreamFixture:
    """A Parquet streaming source that tests write to one batch at a time."""

    def __init__(self, spark, folder, schema):
        self._folder, self._schema = Path(folder), schema
        self._folder.mkdir(parents=True)
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, *rows):
        filename = f"{len(list(self._folder.iterdir()))}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(self._schema, rows), self._folder / f".{filename}"
        )
        (self._folder / f".{filename}").rename(self._folder / filename)
        return self.stream


@contextmanager
def settings(spark, values):
    """Temporarily set Spark configs. On exit they revert to defaults, not previous values."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_duckdb_query(data_dir, statement):
    """Run a DuckDB query against a dataset's tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement)).to_pylist()


def get_reference_sql(query):
    """Return a query's reference SQL from its ``_sql`` module, or None if it has none."""
    module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(module, query.__name__.upper(), None)


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def collect_tuples(result, *columns):
    """Collect the given columns as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_sort_key,
    )


def collect_all_tuples(df):
    return collect_tuples(df, *df.columns)


def assert_same_rows(actual, expected):
    """Assert that rows, columns and column order match, ignoring row order.

    Floats are compared with a small tolerance.
    """
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {name: pair for name, pair in pairs.items() if not _same(*pair)}
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, (dict, list, tuple)):
        items = value.values() if isinstance(value, dict) else value
        return (1, [_sort_key(item) for item in items])
    return (1, value)


def _same(ours, theirs):
    if type(ours) is not type(theirs):
        return False
    if isinstance(ours, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, dict):
        return list(ours) == list(theirs) and _same(
            list(ours.values()), list(theirs.values())
        )
    if isinstance(ours, list):
        return len(ours) == len(theirs) and all(map(_same, ours, theirs))
    return ours == theirs
