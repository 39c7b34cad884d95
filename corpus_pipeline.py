"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the
last preserve their input columns. Each stage's output is written as Parquet under
``spark.checkpoint.dir`` before the next starts, so losing an executor reruns only its active tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from caseledger.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from caseledger.llm.corpus import load
from caseledger.llm.queries import PACKING_VOCABULARY, SEQUENCE_LENGTH
from caseledger.llm.token_ids import Encoder, get_tokenizer_path
from caseledger.workspace import materialize_with_cleanup

# A default 10,000-row Arrow batch is tens of MB of text, copied by both the JVM and the worker.
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on corpus labels."""
    _limit_arrow_batch_size(spark)
    policy = quality_rules.calibrate(docs, load(spark, sf_dir, "labels"))
    evaluated = quality_rules.apply_quality_policy(
        _select_with_row_struct(docs, "doc_id", "text", "lang"), policy
    )
    return evaluated.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster (80% five-word shingle similarity)."""
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and update ``n_chars``, leaving other rows unchanged."""
    _limit_arrow_batch_size(spark)
    df = docs.select("text", struct("*").dropFields("text").alias("row"))
    scanned = secret_scan.scan_documents(df, carry=["row"])
    updated_columns = {
        "text": coalesce("redacted", "text"),
        "n_chars": coalesce(length("redacted"), "row.n_chars"),
    }
    columns = {name: col("row")[name] for name in docs.columns} | updated_columns
    return scanned.select([column.alias(name) for name, column in columns.items()])


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave all documents, weighting each source by sqrt(size) until it is exhausted."""
    df = _select_with_row_struct(docs, "doc_id", "text", "source")
    mixed = mixing.mix_sources(df, mixing.temperature_weights(docs))
    return mixed.orderBy("position").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents in consecutive chunks; return each piece's token ids and position."""
    _limit_arrow_batch_size(spark)
    encoder = Encoder(spark, get_tokenizer_path(PACKING_VOCABULARY))
    return packing.pack_documents(docs, encoder, SEQUENCE_LENGTH, shuffle=False)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all :data:`STAGES` to the corpus's documents and return the packed pieces."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless a limit is already set."""
    if spark.conf.get(_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_BATCH_LIMIT)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, avoiding collisions with operator output."""
    return docs.select(*columns, struct("*").alias("row"))
