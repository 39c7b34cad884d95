"""Parquet tables with idempotent writes, so jobs can retry without duplicating rows.

Every write adds a new, immutable subfolder, so concurrent readers are unaffected. Each table
supports one writer at a time and requires storage with atomic folder renames.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from caseledger.files import Folder
from caseledger.operators.keyed import latest_per_key
from caseledger.operators.skew import semi_join
from caseledger.schemas import INT, build_schema, get_field_types
from caseledger.sources.feeds import read_feed_stream

REVISION = "revision"
MAX_DELTAS = 24

# Commit kinds for a keyed table: a single batch, compacted deltas, or a full snapshot.
_DELTA, _PACKED, _FULL = "delta", "packed", "full"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


class AppendTable:
    """An append-only table that commits each batch once per idempotency token.

    If ``schema`` is provided, the table can be read before the first batch is written.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._schema = schema
        self._folder = Folder(spark, path).create()

    def append(self, df: DataFrame, token: str) -> None:
        """Append a batch, unless one with this token has already been committed."""
        self._folder.commit(
            df.select(self._schema.names) if self._schema else df, token
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        reader = self._folder.spark.read.option("recursiveFileLookup", True)
        return reader.load(self._folder.path, "parquet", self._schema)

    def follow(self) -> DataFrame:
        """Stream both existing and new rows. Requires the table's schema."""
        return read_feed_stream(self._folder.spark, self._folder.path, self._schema)


class _Commit(NamedTuple):
    """A commit to a keyed table. Its fields make up its subfolder name."""

    revision: str
    kind: str
    token: str

    @property
    def name(self) -> str:
        return "-".join(self)


class KeyedTable:
    """A merge-on-read table with one current row per key, maintained by batch upserts.

    The row with the highest ``order`` values is current, regardless of arrival order. Without
    ``order``, the latest merge wins and its number is stored in a ``revision`` column. To delete a
    key, merge a tombstone, which is retained to prevent older rows from reappearing.

    A merge normally writes only the deduplicated batch, so its cost scales with the batch rather
    than the table. Small deltas are compacted into one, and a new full snapshot is written only
    once their total size reaches that of the last snapshot. Columns can be added at any time and
    are read as null in older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self.schema = (
            schema
            if order
            else build_schema(**get_field_types(schema), **{REVISION: INT})
        )
        self.keys = list(keys)
        self._order = list(order) or [REVISION]
        self._folder = Folder(spark, path)

    @property
    def revision(self) -> int:
        """The revision of the latest commit, or 0 for a new table."""
        return _get_latest_revision(self._writes())

    def initialize(self, df: DataFrame) -> None:
        """Load ``df``, which must have unique keys, if the table has no commits yet."""
        if self.revision == 0:
            self._store(self._stamped(df, revision=1), _FULL, "initial", writes=[])

    def merge(self, df: DataFrame, token: str | None = None) -> None:
        """Upsert rows by key. Repeating a merge with the same token is a no-op."""
        commits = self._writes()
        active_commits = _get_active_commits(commits)
        df = self._stamped(df, _get_latest_revision(commits) + 1)
        kind = self._next_kind(active_commits)
        if superseded_commits := _get_superseded_commits(kind, active_commits):
            df = self._scan(superseded_commits).unionByName(df)
        self._store(latest_per_key(df, self.keys, self._order), kind, token, commits)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally semi-joined to ``matching`` on some or all key columns."""
        active_commits = _get_active_commits(self._writes())
        df = self._scan(active_commits)
        if active_commits and matching is not None:
            df = semi_join(df, matching, sorted_by=self.keys)
        return (
            latest_per_key(df, self.keys, self._order)
            if len(active_commits) > 1
            else df
        )

    def merged_after(self, revision: int) -> DataFrame:
        """Return the current rows merged after ``revision``. Only for tables without ``order``."""
        newer_df = self._scan(_get_active_commits(self._writes())).filter(
            col(REVISION) > revision
        )
        is_single_merge = self.revision - revision <= 1
        return (
            newer_df
            if is_single_merge
            else latest_per_key(newer_df, self.keys, self._order)
        )

    def superseded(self) -> list[str]:
        """List the subfolders that new readers no longer need, for a retention policy to expire."""
        commits = self._writes()
        return [
            self._path(commit)
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def _stamped(self, df: DataFrame, revision: int) -> DataFrame:
        if self._order == [REVISION]:
            df = df.withColumn(REVISION, lit(revision))
        return df.select(self.schema.names)

    def _writes(self) -> list[_Commit]:
        return [_Commit(*name.split("-", 2)) for name in self._folder.names()]

    def _path(self, commit: _Commit) -> str:
        return f"{self._folder.path}/{commit.name}"

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        spark = self._folder.spark
        if not commits:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*map(self._path, commits))

    def _next_kind(self, active_commits: list[_Commit]) -> str:
        if not active_commits:
            return _FULL
        full_size, *delta_sizes = (
            (self._folder / commit.name).size() for commit in active_commits
        )
        if sum(delta_sizes) >= full_size:
            return _FULL
        return _PACKED if len(delta_sizes) >= MAX_DELTAS else _DELTA

    def _store(
        self, df: DataFrame, kind: str, token: str | None, writes: list[_Commit]
    ) -> None:
        new_commit = _Commit(
            f"{_get_latest_revision(writes) + 1:010d}", kind, token or uuid.uuid4().hex
        )
        commit = next(
            (existing for existing in writes if existing.token == token), new_commit
        )
        # Sort by key so selective reads can skip most of each file using Parquet statistics.
        self._folder.commit(df.sortWithinPartitions(*self.keys), commit.name)


def _get_latest_revision(writes: list[_Commit]) -> int:
    return int(writes[-1].revision) if writes else 0


def _get_active_commits(writes: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been superseded: a full snapshot followed by deltas."""
    active_commits = []
    for commit in writes:
        superseded_commits = _get_superseded_commits(commit.kind, active_commits)
        active_commits = [
            existing
            for existing in active_commits
            if existing not in superseded_commits
        ] + [commit]
    return active_commits


def _get_superseded_commits(kind: str, active_commits: list[_Commit]) -> list[_Commit]:
    """Return the active commits that are compacted into a new commit of this kind."""
    return {_DELTA: [], _PACKED: active_commits[1:], _FULL: active_commits}[kind]


class MonthlyTable:
    """A table partitioned by ``month``, where a merge rewrites only the affected partitions.

    Rows are stored in ``month=<first day>/revision=<n>``, and each month's highest revision is
    current. All rows for a key must be in the same month, and the one with the highest ``order``
    values is kept. Rerunning a partially failed merge completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._schema = build_schema(**get_field_types(schema), **{REVISION: INT})
        self._keys, self._order = keys, order
        self._folder = Folder(spark, path)

    def merge(self, df: DataFrame) -> int:
        """Upsert rows by key and return the revision of the rewritten partitions."""
        current_revisions = self._current_revisions()
        revision = max(current_revisions.values(), default=0) + 1
        if current_revisions:
            affected_months = df.agg(collect_set(col("month").cast("string"))).first()[
                0
            ]
            stored_df = self._scan(
                {
                    month: current_revisions[month]
                    for month in affected_months
                    if month in current_revisions
                }
            )
            df = df.unionByName(stored_df.drop(REVISION))
        # Rebalance so that small months produce one file and large ones are split across tasks.
        merged_df = latest_per_key(df, self._keys, self._order).hint(
            "rebalance", "month"
        )
        self._folder.commit_parts(
            merged_df, "month", lambda month: _month_partition_path(month, revision)
        )
        return revision

    def read(self) -> DataFrame:
        """Read the current rows, each with the ``revision`` of its month partition."""
        return self._scan(self._current_revisions())

    def _current_revisions(self) -> dict[str, int]:
        current_revisions = {}
        for month_dir in self._folder.names():
            revisions = [
                int(name.partition("=")[2])
                for name in (self._folder / month_dir).names()
            ]
            if revisions:
                current_revisions[month_dir.partition("=")[2]] = max(revisions)
        return current_revisions

    def _scan(self, revisions: dict[str, int]) -> DataFrame:
        spark = self._folder.spark
        root = self._folder.path
        if not revisions:
            return create_empty_df(spark, self._schema)
        paths = [
            f"{root}/{_month_partition_path(*partition)}"
            for partition in revisions.items()
        ]
        stored_df = (
            spark.read.schema(self._schema).option("basePath", root).parquet(*paths)
        )
        return stored_df.select(self._schema.names)


def _month_partition_path(month: str, revision: int) -> str:
    return f"month={month}/{REVISION}={revision}"
