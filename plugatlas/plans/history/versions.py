"""Site history as a type 2 slowly changing dimension (SCD2).

A version covers consecutive snapshots in which a site is present with unchanged tracked fields. It is valid
from the first of those snapshots (inclusive) to the snapshot after the last (exclusive).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from plugatlas.functions.equipment import site_connector_count
from plugatlas.functions.times import timestamp_literal, to_micros
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites, site_columns
from plugatlas.operators.snapshots import list_snapshot_times, get_adjacent_snapshots
from plugatlas.sources.datasets import HISTORY
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

TRACKED_FIELDS = ("operatorid", "address_line", "state", "latitude", "longitude")

_VERSION_COLUMNS = ("site_id", "version_no", "tracked.*", "valid_from", "valid_to")


def _select_tracked_fields(records: DataFrame, *extra_cols: str) -> DataFrame:
    tracked = struct(*site_columns(*TRACKED_FIELDS, connectors=site_connector_count()))
    return distinct_sites(records, *extra_cols, tracked=tracked)


def build_versions(history: DataFrame) -> DataFrame:
    """Build the SCD2 versions of all sites from any number of snapshots in one batch."""
    site_window = Window.partitionBy("site_id").orderBy("snapshot_at")
    in_previous_snapshot = lag("snapshot_at").over(site_window) == col(
        "previous_snapshot_at"
    )
    is_unchanged = in_previous_snapshot & lag("tracked").over(site_window).eqNullSafe(
        col("tracked")
    )
    return (
        _select_tracked_fields(history, "snapshot_at")
        .join(get_adjacent_snapshots(history, "snapshot_at"), "snapshot_at")
        .withColumn("opens", when(is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("opens").over(site_window).cast("int"))
        .groupBy("site_id", "version_no", "tracked")
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            max_by("next_snapshot_at", "snapshot_at").alias("valid_to"),
        )
        .select(*_VERSION_COLUMNS)
    )


class SiteVersions:
    """SCD2 site table that records its processed snapshots in the table labels."""

    def __init__(self, table: Table):
        self.table = table

    def rebuild(self, history: DataFrame) -> None:
        self.table.replace(
            build_versions(history),
            snapshots=[*map(to_micros, list_snapshot_times(history))],
        )

    def merge(self, records: DataFrame, snapshot_at: datetime) -> None:
        """Close and open versions for the next snapshot. Merging an already processed snapshot is a no-op."""
        processed_snapshots = self.table.labels()["snapshots"]
        snapshot_micros = to_micros(snapshot_at)
        if snapshot_micros in processed_snapshots:
            return
        if processed_snapshots and snapshot_micros < max(processed_snapshots):
            raise ValueError(
                f"The snapshot of {snapshot_at} is older than the table; rebuild the table"
            )
        changes = _compute_version_changes(
            self.table.read(), _select_tracked_fields(records), snapshot_at
        )
        self.table.merge(
            changes,
            ["site_id", "version_no"],
            snapshots=[*processed_snapshots, snapshot_micros],
        )


def _compute_version_changes(
    versions: DataFrame, sites: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Return the closed and newly opened versions to upsert for a snapshot."""
    stored_fields = struct(*TRACKED_FIELDS, "connectors").alias("tracked")
    latest_versions = versions.groupBy("site_id").agg(
        max_by(
            struct("version_no", stored_fields, "valid_from", "valid_to"), "version_no"
        ).alias("last")
    )
    last_version = col("last")
    tracked = col("tracked")
    effective_at = timestamp_literal(snapshot_at)
    is_open = last_version.isNotNull() & last_version["valid_to"].isNull()
    closed_version = when(is_open, last_version.withField("valid_to", effective_at))
    new_version = struct(
        (zeroifnull(last_version["version_no"]) + 1).alias("version_no"),
        tracked,
        effective_at.alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
    )
    return (
        latest_versions.join(sites, "site_id", "full")
        .filter(~(is_open & last_version["tracked"].eqNullSafe(tracked)))
        .select(
            "site_id",
            inline(
                array_compact(
                    array(closed_version, when(tracked.isNotNull(), new_version))
                )
            ),
        )
        .select(*_VERSION_COLUMNS)
    )


@job
def site_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 site table by backfilling older snapshots, then merging the latest one incrementally."""
    history = HISTORY.read(spark, data_dir)
    versions = SiteVersions(Warehouse.scratch(spark).table("site_versions"))
    snapshot_times = list_snapshot_times(history)
    is_latest = (
        col("snapshot_at") == timestamp_literal(snapshot_times[-1])
        if snapshot_times
        else lit(False)
    )
    versions.rebuild(history.filter(~is_latest))
    if snapshot_times:
        versions.merge(history.filter(is_latest), snapshot_times[-1])
    return versions.table.read()
