"""Predefined queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a dataset as described in :mod:`caseledger.sources.dataset`. A query that wraps
a streaming or write job runs that job in a sandbox and returns its stored output.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries, used by the tests.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseledger.discovery import get_public_functions
from caseledger.plans import (
    changes,
    documents,
    estimates,
    indicators,
    ingest,
    quality,
    reports,
    topics,
)

MODULES = (ingest, reports, topics, changes, documents, quality, indicators, estimates)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name."""
    return get_public_functions(*MODULES)
