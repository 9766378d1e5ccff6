"""Maintain per-site state from a change feed with late, out-of-order and duplicate edits."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from plugatlas.sizing import broadcast_if_small, is_broadcastable
from plugatlas.storage.scratch import materialize_with_count
from plugatlas.storage.tables import Table

# Maximum number of sites to look up with an IN filter, which lets the scan skip pages with no matching site.
MAX_LISTED_SITES = 200


def edit_state(*payload: Column | str) -> Column:
    """Build a struct that sorts in edit order, so that ``max`` returns the latest edit."""
    return struct("modified_at", "update_id", "is_deleted", *payload)


def filter_by_sites(rows: DataFrame, sites: DataFrame, site_count: int) -> DataFrame:
    """Filter a large table to the given sites, without shuffling it when there are few sites."""
    site_ids = sites.select("site_id")
    if site_count <= MAX_LISTED_SITES:
        return rows.filter(
            col("site_id").isin([site_id for (site_id,) in site_ids.collect()])
        )
    if not is_broadcastable(site_ids, site_count):
        site_ids, site_count = materialize_with_count(site_ids.distinct())
    return rows.join(broadcast_if_small(site_ids, site_count), "site_id", "left_semi")


class SiteStates:
    """A state table with one row per site, holding the ``payload`` columns from its latest edit or the snapshot.

    Deleted sites are kept as tombstones so that a late-arriving older edit cannot restore them. Edits that are
    not newer than the stored state are ignored, so applying a batch is idempotent.
    """

    def __init__(self, table: Table, payload: Sequence[Column]):
        self.table = table
        self._payload = payload

    def start(self, records: DataFrame, **labels: Any) -> None:
        """Initialize the table from a snapshot. Its rows have no edit timestamp, so any edit supersedes them."""
        snapshot_defaults = {
            "modified_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
            "in_snapshot": lit(True),
        }
        sites = records.select(col("id").alias("site_id"), *self._payload).distinct()
        self.table.replace(
            sites.withColumns(snapshot_defaults).sortWithinPartitions("site_id"),
            **labels
        )

    def changes(self, updates: DataFrame, period: Column | None = None) -> DataFrame:
        """Return the ``before`` and ``after`` states of each site changed by the updates, per arrival period.

        Partial aggregation reduces each site's edits to one per period before the shuffle, regardless of volume.
        """
        period = lit(0) if period is None else period
        latest_edits, edit_count = materialize_with_count(
            updates.groupBy(col("id").alias("site_id"), period.alias("period")).agg(
                F.max(edit_state(*self._payload)).alias("after")
            )
        )
        state_struct = struct(*latest_edits.schema["after"].dataType.names).alias(
            "stored"
        )
        stored_states = filter_by_sites(
            self.table.read(), latest_edits, edit_count
        ).select("site_id", "in_snapshot", state_struct)
        preceding_window = (
            Window.partitionBy("site_id")
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            latest_edits.join(stored_states, "site_id", "left")
            .withColumn(
                "before", greatest("stored", F.max("after").over(preceding_window))
            )
            .filter(col("before").isNull() | (col("after") > col("before")))
            .fillna(False, "in_snapshot")
            .drop("stored")
        )

    def apply(self, changes: DataFrame, **labels: Any) -> None:
        """Upsert the latest state of each changed site."""
        latest_states = changes.groupBy("site_id", "in_snapshot").agg(
            F.max("after").alias("after")
        )
        self.table.merge(
            latest_states.select("site_id", "in_snapshot", "after.*"),
            ["site_id"],
            **labels
        )

    def current(self) -> DataFrame:
        """Return the sites that are not deleted."""
        return self.table.read().filter(~col("is_deleted"))


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert changes to retractions (``sign`` -1) and additions (``sign`` 1) for updating a running total."""
    return (
        changes.unpivot(["site_id", "period"], ["before", "after"], "side", "edit")
        .filter(~col("edit.is_deleted"))
        .select(
            "site_id",
            "period",
            when(col("side") == "after", 1).otherwise(-1).alias("sign"),
            "edit.*",
        )
    )
