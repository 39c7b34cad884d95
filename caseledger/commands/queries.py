"""Command for running predefined queries."""

from pyspark.sql import SparkSession

from caseledger import plans


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a dataset and preview the result or write it as Parquet."""
    result_df = plans.catalog()[name](spark, data)
    if output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(output)
