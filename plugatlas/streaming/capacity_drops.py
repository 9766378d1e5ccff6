"""Alerts for edits that reduce a site's connector count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.functions.equipment import site_connector_count
from plugatlas.jobs import job
from plugatlas.operators.edits import filter_by_sites
from plugatlas.operators.ordering import with_previous_values
from plugatlas.operators.records import distinct_sites, site_columns
from plugatlas.sources.datasets import SNAPSHOT, UPDATES
from plugatlas.storage.scratch import materialize_with_count, temporary_checkpoints
from plugatlas.streaming.base import StreamJob


class CapacityDrops(StreamJob):
    """Maintains a log of connector counts per edit and the alerts derived from it.

    A late edit is ordered by event time within its site, which changes the baseline for the next edit. Each
    micro-batch evaluates the new edits and re-evaluates their immediate successors; other alerts are unchanged.
    """

    def __init__(
        self, spark: SparkSession, snapshot: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._snapshot = snapshot

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if self.table("opening_totals").version() is None:
            baseline_df = distinct_sites(
                self._snapshot, connectors_after=site_connector_count()
            )
            self.table("opening_totals").replace(
                baseline_df.sortWithinPartitions("site_id")
            )
        connector_count = when(col("is_deleted"), 0).otherwise(site_connector_count())
        edits_df = stream_df.select(
            *site_columns(
                "update_id",
                "site_id",
                "modified_at",
                "is_deleted",
                connectors_after=connector_count,
            )
        )
        return edits_df.writeStream.foreachBatch(self._merge)

    @temporary_checkpoints()
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        edits_df, edit_count = materialize_with_count(
            batch_df.distinct().withColumn("batch", lit(batch_id).cast("bigint"))
        )
        self.table("edit_totals").merge(edits_df, ["update_id"])
        # Snapshot totals have a null modified_at, so they sort before their site's edits.
        totals_df = (
            self.table("edit_totals")
            .read()
            .unionByName(self.table("opening_totals").read(), True)
        )
        lag_columns = {
            "connectors_before": col("connectors_after"),
            "previous_batch": col("batch"),
        }
        affected_edits_df = (
            with_previous_values(
                filter_by_sites(totals_df, edits_df, edit_count),
                "site_id",
                ["modified_at", "update_id"],
                **lag_columns
            )
            .filter(lit(batch_id).isin(col("batch"), col("previous_batch")))
            .fillna(0, "connectors_before")
            .select(
                "update_id",
                "site_id",
                "modified_at",
                "is_deleted",
                "connectors_before",
                "connectors_after",
            )
        )
        no_capacity_drop = col("connectors_after") >= col("connectors_before")
        self.table("alerts").merge(
            affected_edits_df, ["update_id"], removed=no_capacity_drop, batch=batch_id
        )

    def result(self) -> DataFrame:
        return self.table("alerts").read()


@job
def stream_capacity_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an alert for every edit that reduces its site's connector count."""
    return CapacityDrops(spark, SNAPSHOT.read(spark, data_dir)).catch_up(
        UPDATES.stream(spark, data_dir)
    )
