"""Approximate distinct counts, quantiles and frequent items using bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from plugatlas.functions.equipment import site_connector_count, site_total_kw
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites, site_columns
from plugatlas.sources.datasets import HISTORY, SNAPSHOT
from plugatlas.storage.warehouse import Warehouse

# A theta sketch keeps the 2**bits smallest hashes and is insensitive to duplicates and row order. It is exact
# up to that many distinct values; beyond that, the standard errors are 0.8% and 0.4% respectively.
KEY_METRICS_SKETCH_BITS = 14
SNAPSHOT_SKETCH_BITS = 16

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

# Keeps the count error of a frequent town below 0.03% of all listings.
MAX_TRACKED_TOWNS = 10_000


def estimate_key_metrics(records: DataFrame) -> DataFrame:
    """Estimate distinct stations and operators per country and overall in one scan, shuffling only sketches."""
    # Hash operator names because the sketch ignores empty strings, which count as valid names here.
    operator_hash = when(col("operator").isNotNull(), xxhash64("operator"))
    metrics = {"stations": col("site_id"), "operators": operator_hash}
    country_sketches = (
        records.filter(site_connector_count() > 0)
        .select(*site_columns("site_id", "country_code", "operator"))
        .groupBy("country_code")
        .agg(
            *(
                theta_sketch_agg(expr, KEY_METRICS_SKETCH_BITS).alias(name)
                for name, expr in metrics.items()
            )
        )
    )
    overall = country_sketches.agg(
        *(
            theta_union_agg(name, KEY_METRICS_SKETCH_BITS).alias(name)
            for name in metrics
        )
    )
    return (
        country_sketches.withColumn("is_total", lit(False))
        .unionByName(
            overall.withColumn("is_total", lit(True)), allowMissingColumns=True
        )
        .select(
            "is_total",
            "country_code",
            *(theta_sketch_estimate(name).alias(name) for name in metrics),
        )
    )


def estimate_capacity_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of installed power per site for each state."""
    percentiles = {"p50_kw": 0.5, "p90_kw": 0.9, "p99_kw": 0.99}
    quantiles = percentile_approx(
        "total_kw", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        distinct_sites(records, "state", total_kw=site_total_kw())
        .groupBy("state")
        .agg(
            count("total_kw").alias("sites"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
        .filter(col("sites") > 0)
    )


def estimate_frequent_towns(
    records: DataFrame, min_share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find the towns that account for at least ``min_share`` of all listings.

    The threshold is lowered by ``margin``, which exceeds the sketch's error, to avoid false negatives.
    """
    threshold = min_share - margin
    top_towns = F.expr(
        f"approx_top_k(town, {math.ceil(1 / (threshold - margin))}, {MAX_TRACKED_TOWNS})"
    )
    return (
        records.select(*site_columns("town"))
        .filter(col("town").isNotNull())
        .agg(top_towns.alias("frequent"), count("*").alias("total_listings"))
        .select(inline("frequent").alias("town", "listings"), "total_listings")
        .filter(col("listings") >= threshold * col("total_listings"))
    )


def sketch_snapshots(history: DataFrame) -> DataFrame:
    """Return one row per snapshot with theta sketches of its site and connection ids (at most 512 KB each)."""
    return (
        history.select(
            "snapshot_at", "id", explode_outer("connections.id").alias("connection_id")
        )
        .groupBy("snapshot_at")
        .agg(
            theta_sketch_agg("id", SNAPSHOT_SKETCH_BITS).alias("sites"),
            theta_sketch_agg("connection_id", SNAPSHOT_SKETCH_BITS).alias(
                "connections"
            ),
        )
    )


def estimate_distinct_per_span(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sites and connections for every snapshot range, using a running union from each start."""
    running_window = Window.partitionBy("from_at").orderBy("snapshot_at")
    snapshot_times = sketches.agg(collect_list("snapshot_at")).scalar()

    def estimate_running_distinct(name: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg(name, SNAPSHOT_SKETCH_BITS).over(running_window)
        ).alias(name)

    return (
        sketches.withColumn("times", snapshot_times)
        .withColumn(
            "from_at",
            explode(F.filter("times", lambda start: start <= col("snapshot_at"))),
        )
        .select(
            "from_at",
            col("snapshot_at").alias("to_at"),
            row_number().over(running_window).alias("snapshots"),
            estimate_running_distinct("sites"),
            estimate_running_distinct("connections"),
        )
    )


@job
def approx_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key metrics report's distinct station and operator counts, per country and overall."""
    return estimate_key_metrics(SNAPSHOT.read(spark, data_dir))


@job
def approx_site_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of installed power per site in each state."""
    return estimate_capacity_quantiles(SNAPSHOT.read(spark, data_dir))


@job
def approx_frequent_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the towns that account for at least 0.5% of all listings, with estimated counts."""
    return estimate_frequent_towns(SNAPSHOT.read(spark, data_dir))


@job
def approx_sites_over_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-snapshot sketches and estimate distinct sites and connections for every snapshot range."""
    sketches = sketch_snapshots(HISTORY.read(spark, data_dir))
    return estimate_distinct_per_span(
        Warehouse.scratch(spark).replace("snapshot_sketches", sketches)
    )
