"""Loader for a corpus: a directory of Parquet tables of documents, labels, pages and embeddings."""

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in :data:`TABLES`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*TABLES[table])
