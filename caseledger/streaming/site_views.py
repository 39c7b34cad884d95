"""Materialized view joining two change streams: health sites and their location's latest rates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    nvl2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from caseledger.defaults import REPORT_CUTOFF
from caseledger.operators import report
from caseledger.operators.changes import (
    changes_to_states,
    snapshot_to_states,
    drop_deleted,
)
from caseledger.operators.documents import DOCUMENT_KEY, IdStrategy, to_document_changes
from caseledger.operators.keyed import latest_per_key
from caseledger.operators.skew import adaptive_lookup
from caseledger.schemas import (
    DOCUMENT,
    LONG,
    REPORT,
    ROW_STATE,
    STRING,
    build_schema,
    get_field_types,
)
from caseledger.sources.tables import KeyedTable
from caseledger.streaming.control import cached, write_batches
from caseledger.workspace import materialize

_SITE_TYPES = {
    "doc_id": STRING,
    **get_field_types(DOCUMENT, ["kind", "location", "amount"]),
}
_RATE_TYPES = {
    "row_id": LONG,
    **get_field_types(REPORT, ["date", "mortality_rate", "vaccination_rate"]),
}


class _RowsByLocation:
    """Row states indexed by location. A location change leaves a tombstone at the old location."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, field_types: dict[str, DataType]
    ):
        state_schema = build_schema(
            **(field_types | {"location": STRING}), **get_field_types(ROW_STATE)
        )
        location_schema = build_schema(
            **get_field_types(state_schema, [key, "location", "last_seq"])
        )
        self._key = key
        self.places = KeyedTable(
            spark, f"{path}/places", location_schema, [key], ["last_seq"]
        )
        self.rows = KeyedTable(
            spark, f"{path}/rows", state_schema, ["location", key], ["last_seq"]
        )

    def take_in(self, states: DataFrame, token: str) -> DataFrame:
        """Upsert new or more recent states into ``rows`` and return the affected keys."""
        latest = latest_per_key(
            states.select(self.rows.schema.names), [self._key], ["last_seq"]
        )
        stored_locations = self.places.read(matching=states.select(self._key))
        stored_locations = stored_locations.select(
            self._key, struct("location", "last_seq").alias("known")
        )
        is_newer = coalesce(col("last_seq") > col("known.last_seq"), lit(True))
        affected_locations = array(
            col("location"), nvl2("known", col("known.location"), "location")
        )
        is_old_location = ~col("place").eqNullSafe(col("location"))
        updates = (
            latest.join(stored_locations, self._key, "left")
            .filter(is_newer)
            .withColumn("place", explode(array_distinct(affected_locations)))
            .withColumns(
                {"deleted": col("deleted") | is_old_location, "location": col("place")}
            )
        )
        updates = materialize(updates.select(self.rows.schema.names), "moves")
        self.rows.merge(updates, token)
        return updates.select(self.rows.keys)


class SiteView:
    """Sites joined to the rates from their location's latest metrics row since ``cutoff``.

    Each batch rewrites only changed sites and sites at locations whose metrics changed.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff: date = REPORT_CUTOFF):
        self._cutoff = cutoff
        self._sites = _RowsByLocation(spark, f"{path}/sites", "doc_id", _SITE_TYPES)
        self._figures = _RowsByLocation(spark, f"{path}/figures", "row_id", _RATE_TYPES)
        view_schema = build_schema(
            **_SITE_TYPES, **_RATE_TYPES, **get_field_types(ROW_STATE, ["deleted"])
        )
        self._view = KeyedTable(
            spark, f"{path}/view", view_schema, self._sites.rows.keys
        )

    def initialize(self, sites: DataFrame, metrics: DataFrame) -> None:
        """Build the view from the row states of both snapshots, unless already initialized."""
        for store, states in ((self._sites, sites), (self._figures, metrics)):
            store.places.initialize(states)
            store.rows.initialize(states)
        if self._view.revision == 0:
            self._view.initialize(
                self._joined(self._sites.rows.read(), self._figures.rows.read())
            )

    def update(self, batch: DataFrame, token: str) -> None:
        """Apply a batch of site states (with a ``doc_id``) and metric states (with a ``row_id``)."""
        with cached(batch):
            sites = batch.dropna(subset="doc_id")
            metrics = batch.dropna(subset="row_id")
            changed_keys = (
                self._sites.take_in(sites, token),
                self._figures.take_in(metrics, token)
                .select("location")
                .dropna()
                .distinct(),
            )
            changed_sites, affected_sites = (
                self._sites.rows.read(matching=keys) for keys in changed_keys
            )
            stale_sites = materialize(
                changed_sites.union(affected_sites), "stale-sites"
            )
            location_metrics = self._figures.rows.read(
                matching=stale_sites.select("location").distinct()
            )
            self._view.merge(self._joined(stale_sites, location_metrics), token)
            # Update the location lookups last: a retry must still see the pre-batch locations.
            self._sites.places.merge(sites, token)
            self._figures.places.merge(metrics, token)

    def read(self) -> DataFrame:
        """Return the current view. Rates are null where a site's location has no metrics."""
        return drop_deleted(self._view.read()).select(*_SITE_TYPES, *_RATE_TYPES)

    def _joined(self, sites: DataFrame, metrics: DataFrame) -> DataFrame:
        rates = report.filter_since(drop_deleted(metrics), self._cutoff).select(
            "location", *_RATE_TYPES
        )
        latest_rates = latest_per_key(rates, ["location"], ["date", "row_id"])
        return adaptive_lookup(
            sites, latest_rates, ["location"], spread_by="doc_id", how="left"
        )


def maintain_site_view(
    site_messages: DataFrame,
    site_snapshot: DataFrame,
    metric_changes: DataFrame,
    metric_snapshot: DataFrame,
    view: SiteView,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize ``view`` from the site and metric snapshots, then update it incrementally.

    Both streams are unioned, so the view has a single writer regardless of which one is ahead.
    """

    def to_rate_states(states: DataFrame) -> DataFrame:
        return report.with_rates(states).select(
            "location", *_RATE_TYPES, *ROW_STATE.names
        )

    view.initialize(
        snapshot_to_states(site_snapshot),
        to_rate_states(snapshot_to_states(metric_snapshot)),
    )
    site_changes = to_document_changes(
        site_messages, IdStrategy.FROM_KEY, delete_on_null=True
    )
    site_states = changes_to_states(site_changes, DOCUMENT_KEY).select(
        *_SITE_TYPES, *ROW_STATE.names
    )
    states = site_states.unionByName(
        to_rate_states(changes_to_states(metric_changes)), allowMissingColumns=True
    )
    return write_batches(states, view.update, checkpoint, interval)
