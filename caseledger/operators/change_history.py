"""Row history, point-in-time snapshots, auditing and reconciliation from change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from caseledger.functions.dates import hour_start, timestamp_literal, month_start
from caseledger.operators import skew
from caseledger.operators.changes import (
    ROW_KEY,
    to_row_images,
    dedupe_changes,
    deduplicate,
    get_latest_states,
    image_fields,
    is_delete,
)

# Sentinel log position that sorts base snapshot rows before all changes.
_BASE_ROW_POSITION = -(2**63)


def _build_timeline(
    changes: DataFrame, base: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union deduplicated changes with base rows and add the ``position`` sort key.

    Base rows become inserts with a null ``seq``.
    """
    base_inserts = to_row_images(base, keys, "after").withColumn("op", lit("c"))
    # Including the keys in the deduplication lets filters on them be pushed down to the scan.
    deduped = deduplicate(changes, [*keys, "seq"])
    events = deduped.unionByName(base_inserts, allowMissingColumns=True)
    return events.withColumn("position", coalesce("seq", lit(_BASE_ROW_POSITION)))


def build_row_versions(
    changes: DataFrame, base: DataFrame, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, with its ``seq`` and time validity ranges.

    Every non-delete change opens a version, and the row's next change closes it. A row of
    ``base`` is its key's first version and has null ``from_seq`` and ``valid_from``.
    """
    events = skew.with_window_scans(
        _build_timeline(changes.select(*keys, "seq", "ts", "op", "after"), base, keys),
        keys,
        "position",
        closed_by=skew.lead_scan(struct("seq", "ts")),
        earlier_versions=skew.preceding_sum_scan((~is_delete()).cast("long")),
    )
    return events.filter(~is_delete()).select(
        *keys,
        (col("earlier_versions") + 1).alias("version_no"),
        col("seq").alias("from_seq"),
        col("closed_by.seq").alias("to_seq"),
        col("ts").alias("valid_from"),
        col("closed_by.ts").alias("valid_to"),
        col("closed_by").isNull().alias("is_current"),
        "after.*",
    )


def audit_change_log(
    changes: DataFrame, base: DataFrame, keys: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Find changes inconsistent with their row's previous state, which suggests lost changes.

    The ``finding`` is ``unknown_op``, ``insert_of_existing``, ``change_of_absent`` or
    ``stale_before``, whichever applies first.
    """
    events = skew.with_window_scans(
        _build_timeline(
            changes.select(*keys, "seq", "op", "before", "after"), base, keys
        ),
        keys,
        "position",
        prior=skew.lag_scan(struct("seq", "op", struct("after.*").alias("state"))),
    )
    op, before = col("op"), col("before")
    existed_before = coalesce(col("prior.op") != "d", lit(False))
    finding = (
        when(~op.isin("c", "u", "d"), "unknown_op")
        .when(op == "c", when(existed_before, "insert_of_existing"))
        .when(~existed_before, "change_of_absent")
        .when(before != col("prior.state"), "stale_before")
    )
    return events.select(
        "seq",
        *keys,
        op,
        col("prior.seq").alias("previous_seq"),
        finding.alias("finding"),
    ).dropna(subset="finding")


def tables_as_of(
    changes: DataFrame,
    base: DataFrame,
    days: Sequence[date],
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Return a point-in-time snapshot of the table at the start of each of ``days``.

    Changes are filtered by ``ts``, and the one with the highest ``seq`` is applied. The log and
    the base are each shuffled once, regardless of the number of days.
    """
    days = sorted(set(days))
    state = struct("seq", is_delete().alias("deleted"), "after")
    as_of_states = [
        max_by(state, when(col("ts") < timestamp_literal(day), col("seq")))
        for day in days
    ]
    states_by_key = (
        changes.filter(col("ts") < timestamp_literal(days[-1]))
        .groupBy(*keys)
        .agg(array(*as_of_states).alias("deciding"))
    )
    per_day = (
        to_row_images(base, keys, "original")
        .join(states_by_key, list(keys), "full")
        .select("*", posexplode(lit(days)).alias("day_no", "as_of"))
    )
    change = get("deciding", "day_no")
    is_unchanged = change.isNull()
    exists = when(is_unchanged, col("original").isNotNull()).otherwise(
        ~change["deleted"]
    )
    return (
        per_day.filter(exists)
        .withColumn(
            "row", when(is_unchanged, col("original")).otherwise(change["after"])
        )
        .select("as_of", *keys, "row.*", change["seq"].alias("last_seq"))
    )


def _field_differs(left: str, right: str, field: str) -> Column:
    return ~col(left)[field].eqNullSafe(col(right)[field])


def reconcile(
    changes: DataFrame,
    base: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Apply ``changes`` to ``base`` and return the mismatches with a later ``source`` snapshot.

    A row is ``missing`` from the replica, ``extra`` in it, or ``different`` in the listed fields.
    """
    fields = image_fields(changes)
    replica = get_latest_states(changes, keys, base).select(
        *keys, "last_seq", when(~col("deleted"), struct(*fields)).alias("replica")
    )
    finding = (
        when(col("replica").isNull(), "missing")
        .when(col("source").isNull(), "extra")
        .otherwise("different")
    )
    diff_fields = concat_ws(
        ",", *(when(_field_differs("replica", "source", f), f) for f in fields)
    )
    return (
        replica.join(
            to_row_images(source.select(*keys, *fields), keys, "source"),
            list(keys),
            "full",
        )
        .filter(~col("replica").eqNullSafe(col("source")))
        .select(
            *keys,
            finding.alias("finding"),
            when(finding == "different", diff_fields).alias("fields"),
            "last_seq",
        )
    )


def summarise_field_changes(changes: DataFrame) -> DataFrame:
    """Count updates, changes from and to null, and affected rows per table, month and field."""
    before, after = col("before"), col("after")
    fields = image_fields(changes)
    edit_types = [
        when(before[field].eqNullSafe(after[field]), None)
        .when(before[field].isNull(), "filled")
        .when(after[field].isNull(), "cleared")
        .otherwise("revised")
        for field in fields
    ]
    updates = changes.filter(
        (col("op") == "u") & before.isNotNull() & after.isNotNull()
    ).select(
        "seq",
        "source_table",
        "row_id",
        month_start(col("ts")).alias("month"),
        array(*edit_types).alias("edits"),
    )
    edit_type = col("edit")
    return (
        dedupe_changes(updates)
        .select("*", posexplode("edits").alias("field_no", "edit"))
        .filter(edit_type.isNotNull())
        .groupBy("source_table", "month", get(lit(fields), "field_no").alias("field"))
        .agg(
            count("*").alias("updates"),
            count_if(edit_type == "filled").alias("filled"),
            count_if(edit_type == "cleared").alias("cleared"),
            count_distinct("row_id").alias("rows_touched"),
        )
    )


def find_stale_pages(changes: DataFrame) -> DataFrame:
    """Count the changes affecting each report page (a location and month) per hour.

    A change affects the pages of both its before and after images. Works on batches and streams.
    """
    pages = [
        struct(
            image["location"].alias("location"),
            month_start(image["date"]).alias("month"),
        )
        for image in (col("before"), col("after"))
    ]
    page_changes = changes.select(
        "seq",
        "row_id",
        hour_start(col("ts")).alias("hour_start"),
        array_distinct(array(*pages)).alias("pages"),
    )
    return (
        dedupe_changes(page_changes)
        .select("seq", "hour_start", inline("pages"))
        .dropna(subset=["location", "month"])
        .groupBy("location", "month", "hour_start")
        .agg(count("*").alias("changes"), F.max("seq").alias("last_seq"))
    )
