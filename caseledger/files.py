"""Folder operations on any Hadoop-compatible file system."""

import hashlib
import re
import uuid
from collections.abc import Callable, Collection
from contextlib import closing
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Only the partition subfolders of a staged write are kept, so a _SUCCESS marker would go unused.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return Hadoop's Path class and configuration.

    Cached because the lookup is slower than most file system operations.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class Folder:
    """A handle to a folder that may not exist yet. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._location = path_class(self.path)
        self._system = self._location.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, as required by libraries other than Spark."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def local_path(self) -> str | None:
        """Return the local file system path, or None if the folder is on remote storage."""
        return (
            self._location.toUri().getPath()
            if self._system.getScheme() == "file"
            else None
        )

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def move_to(self, target: "Folder") -> None:
        """Move the folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._location.getParent())
        self._rename(target)

    def _rename(self, target: "Folder") -> None:
        if not self._system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def commit(self, df: DataFrame, name: str) -> None:
        """Atomically write a DataFrame as Parquet to the subfolder ``name``.

        An existing subfolder is left unchanged, so retries are idempotent. The DataFrame is still
        evaluated in that case, because stateful streams require every batch to be consumed.
        """
        with closing(ScratchDirectory(self, "_staging")) as staging_dir:
            df.write.parquet(staging_dir.path)
            staging_dir._move_unless_taken(self / name)

    def commit_parts(
        self,
        df: DataFrame,
        partition_col: str,
        name_fn: Callable[[str], str],
        pre_commit: Callable[[str, "Folder"], None] | None = None,
    ) -> None:
        """Like :meth:`commit`, but write one subfolder ``name_fn(value)`` per partition value.

        ``pre_commit`` is called with each value and its staged folder just before it is committed.
        """
        with closing(ScratchDirectory(self, "_staging")) as staging_dir:
            df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                partition_col
            ).parquet(staging_dir.path)
            for partition_name in staging_dir.names():
                value = partition_name.removeprefix(f"{partition_col}=")
                if pre_commit is not None:
                    pre_commit(value, staging_dir / partition_name)
                (staging_dir / partition_name)._move_unless_taken(self / name_fn(value))

    def _move_unless_taken(self, target: "Folder") -> None:
        if not target.exists():
            self.move_to(target)


class ScratchDirectory(Folder):
    """A uniquely named temporary folder.

    This is the only folder type that can be deleted, and only by its creator.
    """

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def close(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def close_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)


class HighWaterMark:
    """A monotonically increasing value, persisted as the name of a folder's only entry.

    Reads and updates take constant time regardless of the update count. Assumes a single writer.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def read(self) -> int | None:
        """Return the current value, or None if it has never been set."""
        return max(map(int, self._folder.names()), default=None)

    def raise_to(self, value: int) -> None:
        """Atomically advance the mark to ``value``, unless it is already at or above it."""
        current = self.read()
        entry = self._folder / str(value)
        if current is None:
            entry.create()
        elif current < value:
            (self._folder / str(current))._rename(entry)


def sanitize_name(name: str, reserved: Collection[str] = ()) -> str:
    """Return a safe column or folder name, adding a hash if it could collide or be rejected."""
    if re.fullmatch(r"[a-z][a-z0-9_]{0,63}", name) and name not in reserved:
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")[:48] or "x"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"
