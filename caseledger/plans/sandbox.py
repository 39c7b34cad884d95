"""Isolated topics, tables and checkpoints for a single job run over a dataset."""

import logging

from pyspark.sql import SparkSession

from caseledger.files import Folder
from caseledger.session import is_local
from caseledger.sources.database import (
    Database,
    JdbcDatabase,
    ParquetWarehouse,
    embedded_database,
)
from caseledger.sources.topics import FolderBroker
from caseledger.workspace import create_workspace

logger = logging.getLogger(__name__)

JDBC_URL_SETTING = "spark.caseledger.jdbcUrl"


class Sandbox:
    """Lives below ``spark.checkpoint.dir`` until the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._root = create_workspace(spark, label)
        self.checkpoint = self.path("checkpoint")
        self.output = self.path("output")
        self.broker = FolderBroker(spark, self.path("topics"))

    def path(self, name: str) -> str:
        """Return the path to ``name`` inside the sandbox."""
        return f"{self._root}/{name}"

    def database(self, jdbc_url: str | None = None) -> Database:
        """Return the database at ``jdbc_url``, defaulting to ``spark.caseledger.jdbcUrl``.

        If neither is set, a local session uses an embedded database. Cluster executors cannot
        reach an embedded database, so on a cluster this warns and falls back to Parquet tables.
        """
        if url := jdbc_url or self._spark.conf.get(JDBC_URL_SETTING, None):
            return JdbcDatabase(self._spark, url)
        folder = Folder(self._spark, self.path("database"))
        if is_local(self._spark) and folder.local_path():
            return embedded_database(self._spark, folder.local_path())
        logger.warning(
            "%s is not set; tables go to %s as Parquet", JDBC_URL_SETTING, folder.path
        )
        return ParquetWarehouse(self._spark, folder.path)
