"""Current household state and history, built from uploads that may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.nets import nets_for
from catchwork.operators.batches import split_by_time
from catchwork.operators.columns import split_null_keys
from catchwork.operators.keyed import keep_last
from catchwork.operators.ordering import add_running_totals, with_lag
from catchwork.session import run_concurrently
from catchwork.sinks.merged import MergedTable
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize, materialize_with_count

_VISIT_COLUMNS = [
    "household_id",
    "row_order",
    "registered_at",
    "org_unit_name",
    "created_by",
    "members",
]
_REGISTRY_SCHEMA = (
    "household_id string, row_order bigint, registered_at timestamp, org_unit_name string, created_by string, "
    "members bigint, uploads bigint, first_synced_at timestamp"
)


def _latest_visits(visits: DataFrame) -> DataFrame:
    return keep_last(
        visits,
        ["household_id"],
        ["registered_at", "row_order"],
        uploads=F.sum("uploads"),
        first_synced_at=F.min("first_synced_at"),
    )


class HouseholdRegistry:
    """A persistent table of each household's latest visit, with a log of processed uploads."""

    def __init__(self, output: OutputFolder):
        self._output = output
        self._households = MergedTable(
            output, "households", ["household_id"], _REGISTRY_SCHEMA
        )

    def _uncounted(self, uploads: DataFrame, batch_id: int) -> DataFrame:
        """Return uploads not processed by an earlier batch. Only `row_order` is shuffled unless there are replays."""
        # An upload is processed only once its batch is merged. The range filter lets the scan skip most of the log.
        min_row_order, max_row_order = uploads.agg(
            F.min("row_order"), F.max("row_order")
        ).first()
        is_processed = (F.col("batch") < batch_id) & F.col("row_order").between(
            min_row_order, max_row_order
        )
        processed = (
            self._output.read_batches("uploads").where(is_processed).hint("merge")
        )
        replayed, replay_count = materialize_with_count(
            uploads.select("row_order").join(processed, "row_order", "semi")
        )
        return (
            materialize(uploads.join(replayed, "row_order", "anti"))
            if replay_count
            else uploads
        )

    def merge(self, uploads: DataFrame) -> None:
        """Upsert any uploads not already in a committed batch as the next batch."""
        batch_id = self._households.next_batch()
        if batch_id > 0:
            uploads = self._uncounted(uploads, batch_id)
            if uploads.isEmpty():
                return
        valid_uploads, rejected_uploads = split_null_keys(
            uploads, "household_id", "no_household_id"
        )
        run_concurrently(
            self._output.spark,
            lambda: self._output.write_batch(
                "uploads", batch_id, uploads.select("row_order")
            ),
            lambda: self._output.write_batch("quarantine", batch_id, rejected_uploads),
        )

        visits = valid_uploads.select(
            *_VISIT_COLUMNS,
            F.lit(1).alias("uploads"),
            F.col("synced_at").alias("first_synced_at"),
        )
        self._households.merge(batch_id, visits, _latest_visits)

    def merge_all(self, batches: Iterable[DataFrame]) -> None:
        """Merge batches in order, resuming from the first one that a previous run did not commit."""
        for uploads in batches:
            self.merge(uploads)

    def current(self) -> DataFrame:
        """Return one row per household, with its allocated nets."""
        visit_cols = [column for column in _VISIT_COLUMNS if column != "registered_at"]
        return self._households.read().select(
            *visit_cols, nets_for("members").alias("nets"), "uploads", "first_synced_at"
        )


def run_registry_merge(
    spark: SparkSession, registrations: Source, output: str, batches: int = 3
) -> DataFrame:
    """Upsert uploads into the household registry in batches split by sync time, and return the registry.

    Uploads are identified by `row_order`, so a later run can safely include both new and already processed uploads.
    """
    registry = HouseholdRegistry(OutputFolder(spark, output))
    registry.merge_all(
        split_by_time(
            load_table(spark, registrations, "registrations"), "synced_at", batches
        )
    )
    return registry.current()


def household_versions(registrations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each household's size and catchment, with a validity period per version."""
    partition_cols = ["household_id"]
    order_cols = ["registered_at", "row_order"]
    visits = registrations.dropna(subset=["household_id", "registered_at"]).select(
        "household_id", *order_cols, F.struct("org_unit_name", "members").alias("state")
    )
    lagged = with_lag(visits, {"before": F.col("state")}, order_cols, partition_cols)
    flagged = materialize(
        lagged.withColumn("opens", ~F.equal_null("before", "state")).drop("before")
    )
    versioned = add_running_totals(
        flagged, {"version": F.col("opens")}, order_cols, partition_cols
    )

    # A visit that starts a new version is also assigned to the previous version to set its `valid_to`.
    version = F.col("version")
    starts_version = F.col("opens")
    target_versions = F.when(
        starts_version & (version > 1), F.array(version, version - 1)
    ).otherwise(F.array(version))
    is_in_version = version == F.col("version_no")
    state = F.max(F.when(is_in_version & starts_version, F.col("state")))
    return (
        versioned.withColumn(
            "version_no", F.explode(target_versions.cast("array<int>"))
        )
        .groupBy("household_id", "version_no")
        .agg(
            state["org_unit_name"].alias("org_unit_name"),
            state["members"].alias("members"),
            nets_for(state["members"]).alias("nets"),
            F.min("registered_at").alias("valid_from"),
            F.max(F.when(~is_in_version, F.col("registered_at"))).alias("valid_to"),
            F.count_if(is_in_version).alias("uploads"),
        )
    )
