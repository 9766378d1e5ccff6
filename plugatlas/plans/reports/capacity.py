"""Installed equipment and power capacity by site, location and connector type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat_ws,
    count,
    grouping_id,
    when,
    zeroifnull,
)

from plugatlas.functions import equipment
from plugatlas.jobs import job
from plugatlas.operators.records import (
    count_connectors,
    distinct_connections,
    distinct_sites,
)
from plugatlas.operators.states import with_official_state
from plugatlas.operators.summaries import create_literal_df
from plugatlas.sources.datasets import SNAPSHOT, STATES

PLACE = ("country_code", "state", "town")


def summarize_sites(records: DataFrame) -> DataFrame:
    """Return equipment counts, installed power and connector types for each site."""
    return distinct_sites(
        records,
        evses=zeroifnull(equipment.site_evse_count()),
        connectors=equipment.site_connector_count(),
        fast_connectors=equipment.site_fast_connector_count(),
        total_kw=equipment.site_total_kw(),
        max_kw=equipment.site_max_kw(),
        connector_types=concat_ws("|", equipment.site_connector_types()),
    )


def roll_up_capacity(records: DataFrame) -> DataFrame:
    """Roll up sites, connectors and power by town, state and country, with a grand total.

    ``depth`` is the number of grouping columns. The rollup replicates its input once per grouping set,
    so sites are pre-aggregated by town.
    """
    sites = distinct_sites(
        records,
        *PLACE,
        connectors=equipment.site_connector_count(),
        total_kw=equipment.site_total_kw()
    )
    sums = (
        F.sum("connectors").alias("connectors"),
        F.sum("total_kw").cast(equipment.TOTAL_KW_TYPE).alias("total_kw"),
    )
    town_totals = sites.groupBy(*PLACE).agg(count("*").alias("sites"), *sums)
    # A rollup returns no rows for empty input, so add a zero row to guarantee a grand total.
    zero_row = create_literal_df(
        records.sparkSession, [(0, 0)], "sites bigint, connectors bigint"
    )
    depth = len(PLACE) - bit_count(grouping_id())
    return (
        town_totals.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*PLACE)
        .agg(depth.alias("depth"), F.sum("sites").alias("sites"), *sums)
        .filter((col("sites") > 0) | (col("depth") == 0))
        .select("depth", *PLACE, "sites", "connectors", "total_kw")
    )


def count_by_official_state(records: DataFrame, states: DataFrame) -> DataFrame:
    """Count connectors and sites per official state and power type. Unmatched state names are grouped together."""
    connections = distinct_connections(records, ["connectors", "power_type"], "state")
    return (
        with_official_state(
            count_connectors(connections, "state", "power_type"), states
        )
        .groupBy("state_code", "power_type", "state_name")
        .agg(F.sum("connectors").alias("connectors"), F.sum("sites").alias("sites"))
    )


def power_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact percentiles of connector power per connector type and power type.

    Uses a cumulative histogram of distinct power ratings to avoid sorting individual connectors.
    Ratings have two decimal places, which bounds the histogram size.
    """
    group_cols = ("connector_type", "power_type")
    histogram = (
        distinct_connections(records, [*group_cols, "connectors", "power_kw"])
        .filter((col("connectors") > 0) & col("power_kw").isNotNull())
        .groupBy(*group_cols, "power_kw")
        .agg(
            F.sum(F.sum("connectors"))
            .over(Window.partitionBy(*group_cols).orderBy("power_kw"))
            .alias("up_to"),
            F.sum(F.sum("connectors"))
            .over(Window.partitionBy(*group_cols))
            .alias("connectors"),
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("up_to") >= percent * col("connectors"), col("power_kw"))
        )

    return histogram.groupBy(*group_cols, "connectors").agg(
        F.min("power_kw").alias("min_kw"),
        percentile(25).alias("p25_kw"),
        percentile(50).alias("median_kw"),
        percentile(90).alias("p90_kw"),
        F.max("power_kw").alias("max_kw"),
    )


@job
def site_capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each site's equipment, installed power and connector types."""
    return summarize_sites(SNAPSHOT.read(spark, data_dir))


@job
def capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sites, connectors and installed power by town, state and country, with a grand total."""
    return roll_up_capacity(SNAPSHOT.read(spark, data_dir))


@job
def charger_count_by_clean_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connectors per official state and power type after normalising state names."""
    return count_by_official_state(
        SNAPSHOT.read(spark, data_dir), STATES.read(spark, data_dir)
    )


@job
def power_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact power percentiles per connector type and power type to show the spread a mean would hide."""
    return power_percentiles(SNAPSHOT.read(spark, data_dir))
