"""Incrementally maintain the charging-speed report from the edit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.functions.equipment import charging_speed
from plugatlas.jobs import job
from plugatlas.operators.edits import SiteStates, to_signed_deltas
from plugatlas.operators.records import (
    connection_list,
    count_connectors,
    explode_connections,
)
from plugatlas.sources.datasets import SNAPSHOT, UPDATES
from plugatlas.storage.scratch import materialize, temporary_checkpoints
from plugatlas.streaming.base import StreamJob

_COUNTS = ("connectors", "sites")


class LivePowerDistribution(StreamJob):
    """Initializes counts from the snapshot, then applies signed deltas for the sites changed in each micro-batch.

    The counts are written first, followed by the site states, which are labelled with the matching counts
    version. Each batch starts from that version, so a replayed batch cannot double-count.
    """

    def __init__(
        self, spark: SparkSession, snapshot: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._snapshot, self._counts = snapshot, self.table("counts")
        self._sites = SiteStates(self.table("sites"), [col("connection_list")])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        connections_col = connection_list(
            ["connectors", "power_kw", "power_type"]
        ).alias("connection_list")
        if self._sites.table.version() is None:
            self._sites.start(
                self._snapshot.select("id", connections_col), counts_version=1
            )
        if self._counts.version() is None:
            self._counts.replace(_count_bands(self._sites.current()))
        edits = stream_df.select(
            "id", "update_id", "modified_at", "is_deleted", connections_col
        )
        return edits.writeStream.foreachBatch(self._merge)

    @temporary_checkpoints()
    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(self._sites.changes(batch_df))
        previous_counts = self._counts.read(
            self._sites.table.labels()["counts_version"]
        ).withColumn("sign", lit(1))
        counts = (
            previous_counts.unionByName(_count_bands(to_signed_deltas(changes), "sign"))
            .groupBy("charging_speed")
            .agg(*(F.sum(col("sign") * col(name)).alias(name) for name in _COUNTS))
        )
        version = self._counts.replace(
            counts.filter(col("connectors") > 0), batch=batch_id
        )
        self._sites.apply(changes, counts_version=version.number)

    def result(self) -> DataFrame:
        return self._counts.read()


def _count_bands(sites: DataFrame, *group_cols: str) -> DataFrame:
    return count_connectors(
        explode_connections(sites),
        charging_speed().alias("charging_speed"),
        *group_cols
    )


@job
def stream_power_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain connector and site counts per speed band as sites are inserted, updated and deleted."""
    return LivePowerDistribution(spark, SNAPSHOT.read(spark, data_dir)).catch_up(
        UPDATES.stream(spark, data_dir)
    )
