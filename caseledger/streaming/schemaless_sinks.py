"""Streaming sinks for JSON documents whose schema is not known in advance."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from caseledger.files import Folder, sanitize_name
from caseledger.functions.json_text import filter_json_paths
from caseledger.operators.documents import DOCUMENT_KEY
from caseledger.operators.messages import PRECEDENCE_COLUMNS
from caseledger.schemas import MESSAGE, STRING, build_schema, get_field_types
from caseledger.sources.tables import AppendTable, KeyedTable, create_empty_df
from caseledger.streaming.control import cached, write_batches

_STORED_JSON_SCHEMA = build_schema(
    collection=STRING,
    doc_id=STRING,
    **get_field_types(MESSAGE, PRECEDENCE_COLUMNS),
    document=STRING,
)


@dataclass(frozen=True)
class FieldProjection:
    """An allowlist and a blocklist of dotted field paths. ``allow=None`` allows all fields."""

    allow: Sequence[str] | None = None
    block: Sequence[str] = ()


class JsonCollections:
    """A folder with one table of JSON strings per collection, plus a table of rejected messages."""

    def __init__(self, spark: SparkSession, path: str):
        self._collections = Folder(spark, path) / "collections"
        self.rejected = AppendTable(spark, f"{path}/rejected", MESSAGE)

    def merge(self, documents: DataFrame, token: str) -> None:
        """Upsert the most recently sent message for each ``doc_id`` into its ``collection``."""
        for (name,) in documents.select("collection").distinct().collect():
            self._table(sanitize_name(name)).merge(
                documents.filter(col("collection") == name), token
            )

    def read(self, collection: str | None = None) -> DataFrame:
        """Return the documents in ``collection``, or in all collections if it is ``None``."""
        folders = (
            self._collections.names()
            if collection is None
            else [sanitize_name(collection)]
        )
        collection_dfs = (self._table(folder).read() for folder in folders)
        return reduce(
            DataFrame.union,
            collection_dfs,
            create_empty_df(self._collections.spark, _STORED_JSON_SCHEMA),
        )

    def _table(self, folder: str) -> KeyedTable:
        path = (self._collections / folder).path
        return KeyedTable(
            self._collections.spark,
            path,
            _STORED_JSON_SCHEMA,
            DOCUMENT_KEY,
            PRECEDENCE_COLUMNS,
        )


def store_json_documents(
    messages: DataFrame,
    collections: JsonCollections,
    checkpoint: str,
    key_fields: FieldProjection = FieldProjection(),
    value_fields: FieldProjection = FieldProjection(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each message's projected value into its topic's collection by its projected key.

    Fields unaffected by the projections keep their types and full precision. Tombstones are
    skipped. A message is rejected and stored unchanged if its key or value is not a JSON object or
    its projected key is empty. Micro-batch size is controlled by the source of ``messages``.
    """
    projected_key = filter_json_paths(col("key"), key_fields.allow, key_fields.block)
    documents = messages.filter(col("value").isNotNull()).withColumns(
        {
            "collection": col("topic"),
            "doc_id": projected_key,
            "document": filter_json_paths(
                col("value"), value_fields.allow, value_fields.block
            ),
        }
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        is_valid = (coalesce("doc_id", lit("{}")) != "{}") & col("document").isNotNull()
        with cached(batch):
            collections.merge(batch.filter(is_valid), token)
            collections.rejected.append(batch.filter(~is_valid), token)

    return write_batches(documents, write_batch, checkpoint, interval)
