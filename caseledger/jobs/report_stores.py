"""Jobs that store the report by month, as a partitioned table and as a document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseledger.functions.dates import month_start
from caseledger.operators.documents import DOCUMENT_KEY
from caseledger.operators.indicators import monthly_documents
from caseledger.operators.report import rate_report, filter_since
from caseledger.operators.series import drop_null_keys
from caseledger.schemas import DATE, LONG, REPORT, build_schema, get_field_types
from caseledger.sources.tables import KeyedTable, MonthlyTable


def open_monthly_report(spark: SparkSession, path: str) -> MonthlyTable:
    """Open the month-partitioned report, which keeps the last-loaded row per location and date."""
    schema = build_schema(**get_field_types(REPORT), obs_id=LONG, month=DATE)
    return MonthlyTable(
        spark, path, schema, keys=["location", "date"], order=["obs_id"]
    )


def backfill(observations: DataFrame, report: MonthlyTable) -> int:
    """Upsert new, late or revised observations and return the revision of the affected months."""
    rows = rate_report(drop_null_keys(observations), keep=["obs_id"])
    return report.merge(rows.withColumn("month", month_start(col("date"))))


def store_report_documents(observations: DataFrame, path: str) -> KeyedTable:
    """Upsert one document per location and month into a collection, keyed by document ID."""
    documents = monthly_documents(filter_since(observations))
    collection = KeyedTable(
        observations.sparkSession, path, documents.schema, DOCUMENT_KEY
    )
    collection.merge(documents)
    return collection
