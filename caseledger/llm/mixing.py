"""Interleave sources so that every prefix of the stream matches their target proportions.

This is proportionate-fair ("Pfair") scheduling (Baruah et al., 1996) on one processor. The ideal
(fluid) stream consumes all non-exhausted sources at once, in proportion to their weights. A block
is released in the slot where it would start in that stream, and is due where it would end. Until a
source is exhausted, these are ``floor(j / w)`` and ``ceil((j + 1) / w)`` for zero-based block ``j``
at share ``w``. Each slot goes to the released block with the earliest deadline, which keeps every
source less than one block from the ideal stream at all times.

That rule is sequential, but the backlog at any slot can be derived from releases and deadlines
alone. Intervals of slots (the ``stretch`` column) are therefore scheduled in parallel, with the
same result as a sequential pass. The implementation uses only Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from caseledger.operators import skew
from caseledger.workspace import materialize

SCHEDULE_COLUMNS = (
    "share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

_MIN_PERIOD = 2000
_SLOTS_PER_SOURCE = 4
# Snap times this close to an integer slot, so floating-point error cannot widen a block's window.
_TOLERANCE = 1e-6


def temperature_weights(documents: DataFrame, temperature: float = 2.0) -> DataFrame:
    """Compute a ``weight`` per ``source``: its document count to the power ``1 / temperature``."""
    return documents.groupBy("source").agg(
        F.pow(count("*"), 1 / temperature).alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    block_size: int = 1,
    period: int | None = None,
    *,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream mixed by ``weights`` (``source``, ``weight``).

    Each source's documents are shuffled by a seeded hash and split into blocks of ``block_size``.
    When a source is exhausted, its weight is redistributed proportionally among the others. The
    stream thus contains every block once, has no empty slots, and ends with the sources that last
    longest.

    ``period`` is the number of slots per interval and does not affect the result. It must be at
    least the number of weighted sources; the default is four slots per source, and at least 2000.
    Scheduling time is proportional to the number of blocks times the period.

    All rows are returned, with these columns added or replaced: ``share`` (the source's target
    before any source is exhausted), ``block``, ``release``, ``deadline``, ``slot``, ``position``
    (unique, in stream order) and ``selected`` (whether the row is in the stream).

    Null sources, ids and texts are treated like any other value. Duplicate rows get distinct
    positions. Multiple weights for a source are summed; a source without a positive, finite weight
    gets nulls and is not selected. Deadline ties go to the source that sorts first.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    salted = documents.select(
        struct("*").alias("row"),
        _source_key().alias("key"),
        xxhash64(lit(seed), "doc_id", "text").alias("order"),
    ).withColumn("slice", pmod("order", lit(skew.num_salt_buckets(documents))))
    bucket_counts = materialize(salted.groupBy("key", "slice").count(), "mix-slices")
    n_blocks = _ceil_div(F.sum("count"), lit(block_size))
    sources = (
        bucket_counts.groupBy("key")
        .agg(n_blocks.alias("blocks"))
        .join(_aggregate_valid_weights(weights), "key")
    )
    n_sources = sources.count()
    if period is None:
        period = max(_SLOTS_PER_SOURCE * n_sources, _MIN_PERIOD)
    elif n_sources > period:
        raise ValueError(
            f"{n_sources} sources need a period of at least as many slots, not {period}"
        )
    sources = materialize(_with_shares(sources), "mix-sources")
    tickets = materialize(
        _build_block_tickets(sources, n_sources, period), "mix-tickets"
    )
    slots = materialize(_assign_slots(tickets, period), "mix-slots")

    # Rank rows within salt buckets so that a skewed source is spread over many tasks.
    source_window = Window.partitionBy("key").orderBy("slice")
    bucket_offset = F.sum("count").over(source_window) - col("count")
    offsets = bucket_counts.select("key", "slice", bucket_offset.alias("before"))
    rank_in_bucket = (
        row_number().over(Window.partitionBy("key", "slice").orderBy("order")) - 1
    )
    ranked = salted.withColumn("within", rank_in_bucket)
    ranked = skew.adaptive_lookup(ranked, offsets, ["key", "slice"], spread_by="order")

    rank = col("before") + col("within")
    # The broadcast table has one row per source, regardless of corpus size.
    scheduled = (
        ranked.join(
            broadcast(sources.select("key", "source_no", "share")), "key", "left"
        )
        .withColumn("block", _floor_div(rank, lit(block_size)))
        .join(slots.hint("shuffle_hash"), ["source_no", "block"], "left")
    )
    is_selected = col("slot").isNotNull()
    schedule_exprs = (
        col("share"),
        when(is_selected, col("block")),
        col("release"),
        col("deadline"),
        col("slot"),
        col("slot") * block_size + rank % block_size,
        is_selected,
    )
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in SCHEDULE_COLUMNS
    ]
    return scheduled.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in zip(SCHEDULE_COLUMNS, schedule_exprs)),
    )


def _source_key() -> Column:
    return to_json(array(col("source").cast("string")))


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _aggregate_valid_weights(weights: DataFrame) -> DataFrame:
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    return valid_weights.groupBy(_source_key().alias("key")).agg(
        F.sum(weight).alias("weight")
    )


def _repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data that Spark would otherwise process in one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _with_shares(sources: DataFrame) -> DataFrame:
    """Number sources by key; add ``share`` and ``pace`` (weight scaled to avoid overflow)."""
    global_window = Window.partitionBy(lit(0))
    weight = col("weight")
    return sources.select(
        "key",
        "blocks",
        row_number().over(global_window.orderBy("key")).alias("source_no"),
        (weight / F.sum(weight).over(global_window)).alias("share"),
        greatest(weight / F.max(weight).over(global_window), lit(1e-280)).alias("pace"),
    )


def _compute_phases(sources: DataFrame) -> DataFrame:
    """Return one row with the ideal stream's ``phases``, each ending when a source is exhausted.

    A source emits ``pace`` blocks per unit of virtual time. Up to time ``until``, the stream has
    ``done`` blocks from exhausted sources, plus ``pace`` blocks per unit of time from the others.
    """
    exhaustion_asc = Window.partitionBy(lit(0)).orderBy("until", "source_no")
    exhaustion_desc = Window.partitionBy(lit(0)).orderBy(
        desc("until"), desc("source_no")
    )
    phases = sources.withColumn("until", col("blocks") / col("pace")).select(
        "until",
        (F.sum("blocks").over(exhaustion_asc) - col("blocks")).alias("done"),
        F.sum("pace").over(exhaustion_desc).alias("pace"),
    )
    return phases.agg(sort_array(collect_list(struct("*"))).alias("phases"))


def _ideal_stream_length(emitted_blocks: Column, n_phases: int) -> Column:
    """Return the ideal stream's length once a source has emitted ``emitted_blocks`` blocks."""
    virtual_time = emitted_blocks / col("pace")
    steps = [1 << bit for bit in reversed(range(max(n_phases.bit_length(), 1)))]

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(
            get("phases", index + step - 1)["until"] < virtual_time, index + step
        ).otherwise(index)

    def compute_length(index: Column) -> Column:
        phase = get("phases", index)
        return phase["done"] + phase["pace"] * virtual_time

    return aggregate(lit(steps), lit(0), binary_search_step, compute_length)


def _build_block_tickets(sources: DataFrame, n_sources: int, period: int) -> DataFrame:
    """Build each block's ``ticket`` (sortable by deadline) and release interval (``stretch``)."""
    starts = sequence(lit(0), col("blocks") - 1, lit(period))
    chunks = _repartition_for_parallelism(
        sources.withColumn("start", explode(starts)), "source_no", "start"
    )
    block_range = sequence("start", least(col("start") + period, "blocks") - 1)
    blocks = chunks.withColumn("block", explode(block_range)).crossJoin(
        broadcast(_compute_phases(sources))
    )
    block_windows = blocks.select(
        ceil(_ideal_stream_length(col("block") + 1, n_sources) - _TOLERANCE).alias(
            "deadline"
        ),
        "source_no",
        "block",
        floor(_ideal_stream_length(col("block"), n_sources) + _TOLERANCE).alias(
            "release"
        ),
    )
    release_interval = _floor_div(col("release"), lit(period))
    return block_windows.select(
        release_interval.alias("stretch"), struct("*").alias("ticket")
    )


def _compute_backlog(tickets: DataFrame, period: int) -> DataFrame:
    """Return the tickets from earlier intervals that are still queued when each interval starts.

    Each slot serves one block, so the queue length is always the blocks released minus the slots
    elapsed. When the queue shrinks, the lowest-priority blocks remain. Only blocks due after an
    interval ends can carry over, at most one per source, so only those need to be tracked.
    """
    release = col("ticket.release")
    interval_end = (col("stretch") + 1) * period
    n_released = F.sum("count").over(Window.partitionBy(lit(0)).orderBy("stretch"))
    running_totals = (
        tickets.groupBy("stretch")
        .count()
        .select("stretch", n_released.alias("released"))
    )
    latest_first = Window.partitionBy("stretch").orderBy(release.desc(), desc("ticket"))
    arrival_idx = col("released") - row_number().over(latest_first)
    next_release = coalesce(lag(release).over(latest_first), interval_end)
    # "room" is the minimum queue length between a block's arrival and the end of its interval.
    queued = (
        tickets.join(running_totals, "stretch")
        .withColumns({"arrival": arrival_idx, "left": arrival_idx + 1 - next_release})
        .withColumn("room", F.min("left").over(latest_first))
    )
    min_queue_lengths = queued.groupBy(col("stretch").alias("passed")).agg(
        F.min(least("left", col("arrival") - release)).alias("shortest")
    )

    deadline_interval = _floor_div(col("ticket.deadline") - 1, lit(period))
    crossed_interval = explode(sequence("stretch", deadline_interval - 1))
    spanning_tickets = queued.filter(deadline_interval > col("stretch")).withColumn(
        "passed", crossed_interval
    )
    capacity = when(col("passed") == col("stretch"), col("room")).otherwise(
        col("shortest")
    )
    cumulative_window = Window.partitionBy("arrival").orderBy("passed")
    candidates = (
        spanning_tickets.join(min_queue_lengths, "passed")
        .withColumn("room", F.min(capacity).over(cumulative_window).cast("int"))
        .withColumn("stretch", col("passed") + 1)
    )

    def keep_lowest_priority(queue: Column, block: Column) -> Column:
        sorted_queue = sort_array(array_append(queue, block["ticket"]), asc=False)
        return F.slice(sorted_queue, 1, block["room"])

    arrivals = sort_array(collect_list(struct("arrival", "room", "ticket"))).alias(
        "listed"
    )
    backlog = aggregate("listed", _empty_ticket_array(tickets), keep_lowest_priority)
    intervals = (
        _repartition_for_parallelism(candidates, "stretch")
        .groupBy("stretch")
        .agg(arrivals)
    )
    return intervals.select("stretch", explode(backlog).alias("ticket"))


def _assign_slots(tickets: DataFrame, period: int) -> DataFrame:
    """Run earliest-deadline-first on one row per interval; return ticket fields and ``slot``."""

    def enqueue_arrivals(queue: Column, arrivals: Column) -> Column:
        # The queue holds the blocks already scheduled, followed by the pending ones.
        pending = concat(
            F.slice(queue, arrivals["at"] + 1, size(queue)), arrivals["tickets"]
        )
        return concat(F.slice(queue, 1, arrivals["at"]), sort_array(pending))

    interval_start = col("stretch") * period
    release_offset = greatest(col("ticket.release") - interval_start, lit(0)).cast(
        "int"
    )
    intervals = (
        _repartition_for_parallelism(
            tickets.unionByName(_compute_backlog(tickets, period)), "stretch"
        )
        .groupBy("stretch", release_offset.alias("at"))
        .agg(collect_list("ticket").alias("tickets"))
        .groupBy("stretch")
        .agg(sort_array(collect_list(struct("at", "tickets"))).alias("arrivals"))
    )
    schedule = F.slice(
        aggregate("arrivals", _empty_ticket_array(tickets), enqueue_arrivals), 1, period
    )
    assignments = intervals.select(
        "stretch", posexplode(schedule).alias("turn", "ticket")
    )
    return assignments.select("ticket.*", (interval_start + col("turn")).alias("slot"))


def _empty_ticket_array(tickets: DataFrame) -> Column:
    return array().cast(f"array<{tickets.schema['ticket'].dataType.simpleString()}>")
