"""Merge inserts, updates and deletes into the site table."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from plugatlas.functions.addresses import full_address
from plugatlas.jobs import job
from plugatlas.operators.edits import SiteStates
from plugatlas.operators.records import site_columns
from plugatlas.sources.datasets import SNAPSHOT, UPDATES
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse


class SiteTable:
    """A flat site table whose merges are idempotent and independent of how the edits are batched."""

    def __init__(self, table: Table):
        columns = site_columns(
            "uuid",
            "town",
            "state",
            "latitude",
            "longitude",
            "operator",
            address=full_address(),
        )
        self._states = SiteStates(table, columns)

    def start(self, records: DataFrame) -> None:
        self._states.start(records)

    def merge(self, updates: DataFrame) -> None:
        self._states.apply(self._states.changes(updates))

    def read(self) -> DataFrame:
        """Return the current sites, each with its last update id and ``origin``."""
        origin = when(col("update_id").isNull(), "snapshot").when(
            col("in_snapshot"), "updated"
        )
        return self._states.current().select(
            "site_id",
            "uuid",
            "address",
            col("town").alias("city"),
            "state",
            "latitude",
            "longitude",
            "operator",
            col("update_id").alias("last_update_id"),
            origin.otherwise("inserted").alias("origin"),
        )


def split_by_arrival_time(updates: DataFrame, count: int) -> list[DataFrame]:
    """Split edits into ``count`` batches covering equal arrival-time intervals, earliest first."""
    arrival_micros = unix_micros("received_at")
    min_micros, max_micros = updates.agg(
        zeroifnull(F.min(arrival_micros)), zeroifnull(F.max(arrival_micros))
    ).first()
    boundaries = [
        timestamp_micros(lit(min_micros + (max_micros + 1 - min_micros) * i // count))
        for i in range(count + 1)
    ]
    received_at = col("received_at")
    return [
        updates.filter((received_at >= start) & (received_at < end))
        for start, end in itertools.pairwise(boundaries)
    ]


@job
def site_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot's sites, merge the edits in batches and return the current sites."""
    sites = SiteTable(Warehouse.scratch(spark).table("sites"))
    sites.start(SNAPSHOT.read(spark, data_dir))
    for batch in split_by_arrival_time(UPDATES.read(spark, data_dir), count=2):
        sites.merge(batch)
    return sites.read()
