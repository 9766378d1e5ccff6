"""Merge site edits into the connection table. An edit lists all of a site's connections, so omitted ones are deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from plugatlas.jobs import job
from plugatlas.operators.edits import edit_state, filter_by_sites
from plugatlas.operators.records import deduplicate_connections_by_id
from plugatlas.sources.datasets import SNAPSHOT, UPDATES
from plugatlas.storage.scratch import materialize, materialize_with_count
from plugatlas.storage.warehouse import Warehouse

MERGE_KEY = ("site_id", "connection_id")
MERGED_FIELDS = (
    "quantity",
    "connectiontypeid",
    "currenttypeid",
    "voltage",
    "amps",
    "powerkw",
)


class ConnectionTable:
    """A table keyed by site and connection id, with a state table tracking the last edit applied to each site."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("site_connections")
        self._applied = warehouse.table("site_connections_applied")

    def start(self, records: DataFrame) -> None:
        """Initialize the table from a snapshot's connections and reset the applied-edit state."""
        if self._applied.version():
            self._applied.replace(self._applied.read().limit(0))
        self.table.replace(
            deduplicate_connections_by_id(records, MERGED_FIELDS).sortWithinPartitions(
                *MERGE_KEY
            )
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Apply each site's latest edit if it is newer than the last one applied, and return the net changes."""
        latest_edits, edit_count = materialize_with_count(self._new_winners(updates))
        upserted_sites = latest_edits.filter(~col("edit.is_deleted")).select(
            col("site_id").alias("id"), "edit.connections"
        )
        values = struct(*MERGED_FIELDS)
        existing = filter_by_sites(self.table.read(), latest_edits, edit_count).select(
            *MERGE_KEY, values.alias("old")
        )
        incoming = deduplicate_connections_by_id(upserted_sites, MERGED_FIELDS).select(
            *MERGE_KEY, values.alias("new")
        )
        changes = materialize(
            existing.join(incoming, list(MERGE_KEY), "full").filter(
                ~col("old").eqNullSafe(col("new"))
            )
        )

        is_removed = col("new").isNull()
        self.table.merge(
            changes.select(*MERGE_KEY, "new.*", "new"), MERGE_KEY, removed=is_removed
        )
        self._applied.merge(
            latest_edits.select("site_id", "edit.modified_at", "edit.update_id"),
            ["site_id"],
        )
        action = (
            when(col("old").isNull(), "insert")
            .when(is_removed, "delete")
            .otherwise("update")
        )
        return changes.select(
            *MERGE_KEY,
            action.alias("action"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for name in ("quantity", "powerkw")
                for side in ("old", "new")
            ),
        )

    def _new_winners(self, updates: DataFrame) -> DataFrame:
        latest_edits = updates.groupBy(col("id").alias("site_id")).agg(
            F.max(edit_state("connections")).alias("edit")
        )
        if self._applied.version() is None:
            return latest_edits
        is_newer = struct("edit.modified_at", "edit.update_id") > struct(
            "modified_at", "update_id"
        )
        return (
            latest_edits.join(self._applied.read(), "site_id", "left")
            .filter(is_newer)
            .select("site_id", "edit")
        )


@job
def connection_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's connections, merge the edits and return the net changes."""
    connections = ConnectionTable(Warehouse.scratch(spark))
    connections.start(SNAPSHOT.read(spark, data_dir))
    return connections.merge(UPDATES.read(spark, data_dir))
