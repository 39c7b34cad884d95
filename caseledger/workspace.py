"""Scratch directories on shared storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from caseledger.files import Folder, ScratchDirectory
from caseledger.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "workspace_cleanup", default=None
)


def create_workspace(spark: SparkSession, label: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    It lasts until the application ends, or until the enclosing :func:`short_lived` block does.
    """
    scratch_dir = ScratchDirectory(Folder(spark, _get_checkpoint_dir(spark)), label)
    scratch_dir.create()
    if (cleanup := _cleanup_stack.get()) is None:
        scratch_dir.close_at_exit()
    else:
        cleanup.callback(scratch_dir.close)
    return scratch_dir.path


@contextmanager
def short_lived() -> Iterator[None]:
    """Remove the block's workspaces on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a workspace and read it back to truncate its lineage."""
    return _store(rows, create_workspace(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and remove any intermediate workspaces it created."""
    folder = create_workspace(spark, label)
    with short_lived():
        return _store(compute(), folder)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseledger-"))
    return sc.getCheckpointDir()
