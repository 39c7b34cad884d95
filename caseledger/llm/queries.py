"""Corpus queries that run each operator with production settings, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from caseledger.llm import (
    language_id,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    secret_scan,
    token_store,
)
from caseledger.llm.corpus import load
from caseledger.llm.similarity_tiles import Similarity
from caseledger.llm.token_ids import Encoder, get_tokenizer_path
from caseledger.workspace import create_workspace

STORE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    documents = load(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    model = language_id.train_language_model(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document quality metrics and verdicts, using certified per-language thresholds."""
    documents = load(spark, data_dir, "documents")
    policy = quality_rules.calibrate(documents, load(spark, data_dir, "labels"))
    return quality_rules.apply_quality_policy(documents, policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
        "risk_bound",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back via the index and checksum the ids."""
    store = token_store.write_token_store(
        load(spark, data_dir, "documents"),
        Encoder(spark, get_tokenizer_path(STORE_VOCABULARY)),
        f"{create_workspace(spark, 'token-store')}/store",
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rules' spans."""
    findings = secret_scan.scan_documents(load(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return findings.select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    encoder = Encoder(spark, get_tokenizer_path(PACKING_VOCABULARY))
    pieces = packing.pack_documents(
        load(spark, data_dir, "documents"), encoder, SEQUENCE_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    documents = load(spark, data_dir, "documents")
    return near_duplicates.near_duplicates(
        documents, Similarity(shingle_words=4, percent=80)
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.bootstrap_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a stream that weights sources by the square root of their size."""
    documents = load(spark, data_dir, "documents")
    mixed = mixing.mix_sources(documents, mixing.temperature_weights(documents))
    return mixed.select("doc_id", "source", *mixing.SCHEDULE_COLUMNS)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
