"""SparkSession helpers for the CLI and tests. Jobs also accept any other session."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing CSV or JSON costs far more than opening a file, so pack input partitions by size.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every expression slows down planning for each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving resources and the default master to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def read_with_defaults(
    spark: SparkSession,
    defaults: dict[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a DataFrame with ``read_fn``, applying ``defaults`` for configs not set on ``spark``.

    A source keeps using the config of the session that created it. It is therefore created in a
    copy of the session and returned through a global temp view, leaving ``spark`` unchanged.
    """
    reader_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
