"""Build and apply change data capture (CDC) logs.

A change has a log position ``seq``, an ``op`` (``c`` insert, ``u`` update, ``d`` delete), the
row's key, and its ``before`` and ``after`` images as structs. Changes are ordered only by ``seq``:
they may arrive out of order and more than once.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from caseledger.defaults import CHANGE_TOPIC_PREFIX
from caseledger.operators.keyed import latest_per_key
from caseledger.schemas import ROW_CHANGE, build_schema, get_field_types

ROW_KEY = ("row_id",)
TABLE_ROW_KEY = ("source_table", "row_id")


def is_delete() -> Column:
    """Return whether a change is a delete. Every other op upserts the ``after`` image."""
    return col("op") == "d"


def image_fields(changes: DataFrame) -> list[str]:
    """Return the field names of a change log's row images."""
    return changes.schema["after"].dataType.names


def to_row_images(
    snapshot: DataFrame, keys: Sequence[str], image_col: str
) -> DataFrame:
    """Select the keys and pack all other columns into a struct named ``image_col``."""
    fields = [column for column in snapshot.columns if column not in keys]
    return snapshot.select(*keys, struct(*fields).alias(image_col))


def change_log_schema(
    table_schema: StructType, keys: Sequence[str] = ROW_KEY
) -> StructType:
    """Build the change log schema for a table with the given schema and keys."""
    image_schema = StructType(
        [field for field in table_schema if field.name not in keys]
    )
    return build_schema(
        **get_field_types(ROW_CHANGE, ["seq", "tx_id", "source_table"]),
        **get_field_types(table_schema, keys),
        **get_field_types(ROW_CHANGE, ["op", "ts"]),
        before=image_schema,
        after=image_schema,
    )


def flatten_images(changes: DataFrame) -> DataFrame:
    """Replace each image with ``has_<image>`` and one ``<image>_<field>`` column per field."""
    exprs = []
    for name in ("before", "after"):
        exprs.append(f"{name} IS NOT NULL AS has_{name}")
        exprs.extend(
            f"{name}.`{field}` AS `{name}_{field}`" for field in image_fields(changes)
        )
    return changes.selectExpr("*", *exprs).drop("before", "after")


def include_tables(changes: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Filter changes to the listed tables. Names must match exactly."""
    return changes.filter(col("source_table").isin(*tables))


def topic_name(*parts: str | Column | None) -> Column:
    """Join the parts of a topic name with dots, skipping nulls and empty string literals."""
    non_empty_parts = [part for part in parts if isinstance(part, Column) or part]
    return concat_ws(".", *map(lit, non_empty_parts))


def route_changes(
    changes: DataFrame,
    prefix: str | None = CHANGE_TOPIC_PREFIX,
    suffix: str | None = None,
) -> DataFrame:
    """Add a ``topic`` column derived from each change's source table."""
    return changes.withColumn("topic", topic_name(prefix, col("source_table"), suffix))


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, in a batch or over the lifetime of a stream.

    Batch queries get partial aggregation before the shuffle. Streaming queries do not, so each
    task first deduplicates its Arrow batches statelessly; otherwise all duplicates of a hot key
    would be shuffled to one task. A single state store then holds each key once.
    """
    keys = list(keys)
    if df.isStreaming:
        df = df.mapInArrow(partial(_deduplicate_batches, keys), df.schema)
    return df.dropDuplicates(keys)


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "_row", [np.arange(len(batch))]
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        yield batch.take(first_rows["_row_min"].to_numpy())


def dedupe_changes(
    changes: DataFrame, within: str | None = None, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Drop duplicate deliveries of each change.

    Streaming state is unbounded unless ``within``, such as ``"7 days"``, sets a watermark delay on
    ``ts``. State then expires, and changes that arrive behind the watermark are dropped.
    """
    # Snapshot inserts share one seq, so the deduplication key must include the row key.
    dedup_keys = [
        name for name in ("seq", "source_table", *keys) if name in changes.columns
    ]
    if within is None or not changes.isStreaming:
        return deduplicate(changes, dedup_keys)
    return (
        changes.withColumn("_time", col("ts").cast("timestamp"))
        .withWatermark("_time", within)
        .dropDuplicatesWithinWatermark(dedup_keys)
        .drop("_time")
    )


def snapshot_to_changes(
    snapshot: DataFrame, table: str, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Convert a snapshot to the initial inserts of a change log, all with ``seq`` 0."""
    images = to_row_images(snapshot, keys, "after")
    return images.select(
        lit(0).cast("long").alias("seq"),
        lit(table).alias("source_table"),
        *keys,
        lit("c").alias("op"),
        lit(None).cast("timestamp_ntz").alias("ts"),
        lit(None).cast(images.schema["after"].dataType).alias("before"),
        "after",
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Return the changes that turn ``old`` into ``new``. Null equals null and NaN equals NaN."""
    before, after = col("before"), col("after")
    op = when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
    return (
        to_row_images(old, keys, "before")
        .join(to_row_images(new.select(old.columns), keys, "after"), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(*keys, op.alias("op"), before, after)
    )


def snapshot_to_states(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot to row states that any change overrides; see :func:`changes_to_states`."""
    return snapshot.withColumns(
        {"last_seq": lit(None).cast("long"), "deleted": lit(False)}
    )


def changes_to_states(changes: DataFrame, keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Map each change to its resulting row state: keys, fields, ``last_seq`` and ``deleted``."""
    normalised = changes.withColumn("after", when(~is_delete(), col("after")))
    return normalised.select(
        *keys, "after.*", col("seq").alias("last_seq"), is_delete().alias("deleted")
    )


def get_latest_states(
    changes: DataFrame, keys: Sequence[str] = ROW_KEY, base: DataFrame | None = None
) -> DataFrame:
    """Return the latest state of every row in ``base`` or in the log, including deleted rows."""
    states = changes_to_states(changes, keys)
    if base is not None:
        states = states.unionByName(snapshot_to_states(base))
    return latest_per_key(states, keys, ["last_seq"])


def drop_deleted(states: DataFrame) -> DataFrame:
    """Filter out deleted rows and drop the ``deleted`` flag."""
    return states.filter(~col("deleted")).drop("deleted")


def apply_changes(
    changes: DataFrame, keys: Sequence[str] = ROW_KEY, base: DataFrame | None = None
) -> DataFrame:
    """Apply a change log and return the table with each row's ``last_seq`` (null if unchanged)."""
    return drop_deleted(get_latest_states(changes, keys, base))


def compact_changes(
    changes: DataFrame, keys: Sequence[str] = TABLE_ROW_KEY
) -> DataFrame:
    """Compact the log to one net change per row, omitting rows inserted and then deleted."""
    initial_state = struct(
        (col("op") != "c").alias("present"), col("before").alias("image")
    )
    final_state = struct((~is_delete()).alias("present"), col("after").alias("image"))
    net_changes = changes.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        min_by(initial_state, "seq").alias("opening"),
        max_by(final_state, "seq").alias("closing"),
    )
    # Count separately to keep the row images out of the shuffle by key and seq.
    counts = changes.groupBy(*keys).agg(count_distinct("seq").alias("changes"))
    existed_before = col("opening.present")
    exists_after = col("closing.present")
    return (
        net_changes.filter(existed_before | exists_after)
        .join(counts, list(keys))
        .select(
            *keys,
            when(~existed_before, "c")
            .when(~exists_after, "d")
            .otherwise("u")
            .alias("op"),
            "first_seq",
            "last_seq",
            "changes",
            when(existed_before, col("opening.image")).alias("before"),
            when(exists_after, col("closing.image")).alias("after"),
        )
    )
