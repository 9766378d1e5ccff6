"""Derive each site's status from its presence in the snapshots, since silver only stores a constant status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    collect_set,
    max_by,
    size,
    when,
)

from plugatlas.functions.times import to_utc_date
from plugatlas.jobs import job
from plugatlas.operators.snapshots import get_adjacent_snapshots
from plugatlas.sources.datasets import HISTORY


def derive_lifecycles(history: DataFrame) -> DataFrame:
    """Return each site's first and last seen times, reappearance count, status and decommissioning date."""
    sites = (
        history.join(get_adjacent_snapshots(history, "snapshot_at"), "snapshot_at")
        .groupBy(col("id").alias("site_id"))
        .agg(
            collect_set("snapshot_at").alias("seen"),
            collect_set("next_snapshot_at").alias("following"),
            max_by("next_snapshot_at", "snapshot_at").alias("missed_at"),
        )
    )
    active_period_count = size(array_except("seen", "following"))
    return sites.select(
        "site_id",
        array_min("seen").alias("first_seen"),
        array_max("seen").alias("last_seen"),
        size("seen").alias("snapshots_seen"),
        (active_period_count - 1).alias("comebacks"),
        when(col("missed_at").isNull(), "active").otherwise("removed").alias("status"),
        to_utc_date(col("missed_at")).alias("decommissioned"),
    )


@job
def site_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each site's status and decommissioning date from the snapshots it appears in."""
    return derive_lifecycles(HISTORY.read(spark, data_dir))
