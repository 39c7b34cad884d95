"""Incremental aggregates that apply corrections and update only the groups a batch affects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from caseledger.defaults import OBSERVATION_TOPIC, REPORT_CUTOFF
from caseledger.functions.dates import week_start
from caseledger.functions.numbers import finite_or_null, zero_if_null
from caseledger.operators import reversible_sums
from caseledger.operators.changes import (
    ROW_KEY,
    changes_to_states,
    snapshot_to_states,
    drop_deleted,
)
from caseledger.operators.keyed import latest_per_key
from caseledger.operators.messages import (
    PRECEDENCE_COLUMNS,
    restore_original_precedence,
    decode_keyed_observations,
)
from caseledger.operators.report import filter_since
from caseledger.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MESSAGE,
    ROW_STATE,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import REVISION, KeyedTable
from caseledger.sources.topics import TopicSource
from caseledger.streaming.control import cached, write_batches

_TOTAL_SOURCE_COLUMNS = {"cases": "new_cases", "deaths": "new_deaths"}
_DAILY_COUNT_TYPES = dict.fromkeys(_TOTAL_SOURCE_COLUMNS.values(), DOUBLE)


class WeeklyTotals:
    """Case and death totals per location and week, stored with the underlying daily counts."""

    def __init__(self, spark: SparkSession, path: str):
        week_key_types = {"location": STRING, "week_start": DATE}
        daily_schema = build_schema(
            **week_key_types,
            date=DATE,
            **_DAILY_COUNT_TYPES,
            **get_field_types(MESSAGE, PRECEDENCE_COLUMNS),
        )
        weekly_schema = build_schema(
            **week_key_types, days=INT, cases=DOUBLE, deaths=DOUBLE
        )
        # Put the week first in the key, because a batch mostly affects the last few weeks.
        day_key = ["week_start", "location", "date"]
        self._days = KeyedTable(
            spark, f"{path}/days", daily_schema, day_key, PRECEDENCE_COLUMNS
        )
        self._weeks = KeyedTable(
            spark, f"{path}/weeks", weekly_schema, list(week_key_types)
        )

    def update(self, observations: DataFrame, token: str) -> None:
        """Upsert observations, which must have a location, and recompute the affected weeks."""
        with cached(
            observations.withColumn("week_start", week_start(col("date")))
        ) as daily_counts:
            self._days.merge(daily_counts, token)
            affected_days = self._days.read(
                matching=daily_counts.select(self._weeks.keys)
            )
            weekly_totals = affected_days.groupBy(self._weeks.keys).agg(
                count("*").cast("int").alias("days"),
                *(
                    zero_if_null(F.sum(source_col)).alias(name)
                    for name, source_col in _TOTAL_SOURCE_COLUMNS.items()
                ),
            )
            self._weeks.merge(weekly_totals, token)

    def read(self) -> DataFrame:
        """Return the current weekly totals."""
        return self._weeks.read().drop(REVISION)


def maintain_weekly_totals(
    source: TopicSource,
    totals: WeeklyTotals,
    checkpoint: str,
    topic: str = OBSERVATION_TOPIC,
    cutoff: date = REPORT_CUTOFF,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain weekly totals, applying arbitrarily late revisions and ignoring redeliveries."""
    observations = decode_keyed_observations(
        restore_original_precedence(source.subscribe(topic)), list(_DAILY_COUNT_TYPES)
    )
    return write_batches(
        filter_since(observations, cutoff), totals.update, checkpoint, interval
    )


class LocationTotals:
    """Row, case and death totals per location, stored with each row's current contribution.

    Retractions use the stored contribution, because a change event's ``before`` image may be
    missing or stale.
    """

    _SUMS = reversible_sums.partial_sum_types(list(_TOTAL_SOURCE_COLUMNS))

    def __init__(self, spark: SparkSession, path: str):
        row_schema = build_schema(
            row_id=LONG,
            location=STRING,
            **_DAILY_COUNT_TYPES,
            **get_field_types(ROW_STATE),
        )
        totals_schema = build_schema(location=STRING, scale=INT, **self._SUMS)
        self._rows = KeyedTable(
            spark, f"{path}/rows", row_schema, ROW_KEY, ["last_seq"]
        )
        self._totals = KeyedTable(
            spark, f"{path}/totals", totals_schema, ["location", "scale"]
        )

    def initialize(self, snapshot: DataFrame) -> None:
        """Load the totals and row states from a snapshot, unless already initialized."""
        states = snapshot_to_states(snapshot)
        self._totals.initialize(self._added_up(self._contributions(states, 1)))
        self._rows.initialize(states)

    def update(self, states: DataFrame, token: str) -> None:
        """Apply row states to the totals, ignoring any that are not newer than the stored state."""
        with cached(states.select(self._rows.schema.names)) as incoming:
            before = self._rows.read(matching=incoming.select(*ROW_KEY))
            after = latest_per_key(before.unionByName(incoming), ROW_KEY, ["last_seq"])
            row_deltas = self._contributions(after, 1).union(
                self._contributions(before, -1)
            )
            with cached(self._added_up(row_deltas)) as location_deltas:
                current_totals = self._totals.read(
                    matching=location_deltas.select("location")
                ).drop(REVISION)
                # Merge totals first: on a retry, the idempotency token prevents double counting.
                self._totals.merge(
                    self._added_up(current_totals.unionByName(location_deltas)), token
                )
            self._rows.merge(incoming, token)

    def read(self) -> DataFrame:
        """Return the current totals for locations with at least one row."""
        sums = [
            F.sum("row_count").alias("row_count"),
            *map(reversible_sums.total, _TOTAL_SOURCE_COLUMNS),
        ]
        return (
            self._totals.read()
            .groupBy("location")
            .agg(*sums)
            .filter(col("row_count") > 0)
        )

    @staticmethod
    def _contributions(states: DataFrame, sign: int) -> DataFrame:
        measures = {
            name: zero_if_null(finite_or_null(col(source_col)))
            for name, source_col in _TOTAL_SOURCE_COLUMNS.items()
        }
        return reversible_sums.to_sum_deltas(
            drop_deleted(states), ["location"], measures, lit(sign)
        )

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).cast(data_type).alias(name)
            for name, data_type in self._SUMS.items()
        ]
        return contributions.groupBy("location", "scale").agg(*sums)


def maintain_location_totals(
    changes: DataFrame,
    snapshot: DataFrame,
    totals: LocationTotals,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain location totals from one table's inserts, updates, location changes and deletes."""
    totals.initialize(snapshot)
    return write_batches(
        changes_to_states(changes), totals.update, checkpoint, interval
    )
