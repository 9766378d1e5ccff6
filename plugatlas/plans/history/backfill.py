"""Backfill key metrics for historical snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_divide, when

from plugatlas.functions.equipment import (
    site_connector_count,
    site_rated_connector_count,
    site_total_kw,
)
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites
from plugatlas.sources.datasets import HISTORY
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse


def compute_snapshot_metrics(history: DataFrame) -> DataFrame:
    """Compute station, connector and operator counts and mean power per snapshot, for sites with a connector."""
    site_metrics = {
        "connectors": site_connector_count(),
        "rated": site_rated_connector_count(),
        "kw": site_total_kw(),
    }
    is_station = col("connectors") > 0
    return (
        distinct_sites(history, "snapshot_at", "operator", **site_metrics)
        .groupBy("snapshot_at")
        .agg(
            count_if(is_station).alias("total_charging_stations"),
            F.sum("connectors").alias("connectors"),
            try_divide(F.sum("kw"), F.sum("rated"))
            .cast("decimal(11,6)")
            .alias("average_connector_power"),
            count_distinct(when(is_station, col("operator"))).alias("unique_operators"),
        )
    )


def backfill_metrics(history: DataFrame, table: Table) -> None:
    """Upsert the metrics for the snapshots in ``history``, leaving other snapshots' rows unchanged."""
    table.merge(compute_snapshot_metrics(history), ["snapshot_at"])


@job
def key_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the key metrics for every archived snapshot."""
    table = Warehouse.scratch(spark).table("key_metrics_by_snapshot")
    backfill_metrics(HISTORY.read(spark, data_dir), table)
    return table.read()
