"""Network growth and connector type mix over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from plugatlas.functions.equipment import site_connector_count
from plugatlas.functions.times import parse_registry_date
from plugatlas.jobs import job
from plugatlas.operators.records import (
    count_connectors,
    distinct_connections,
    distinct_sites,
)
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize


def plug_mix_by_year(records: DataFrame) -> DataFrame:
    """Return connector count, site count and connector share per connector type and site creation year."""
    year = F.year(parse_registry_date(col("datecreated")))
    connections = distinct_connections(
        records, ["connectors", "connector_type"], created_year=year
    )
    type_counts = materialize(
        count_connectors(connections, "created_year", "connector_type")
    )
    yearly_totals = type_counts.groupBy(col("created_year").alias("year")).agg(
        F.sum("connectors").alias("in_year")
    )
    return type_counts.join(
        yearly_totals, col("created_year").eqNullSafe(col("year"))
    ).select(
        *type_counts.columns, (col("connectors") / col("in_year")).alias("year_share")
    )


def monthly_growth(records: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series of commissioned sites and connectors per country, with running totals.

    The window runs over monthly aggregates. Each row is then exploded to fill the empty months that follow it.
    """
    month = col("month")
    country_window = Window.partitionBy("country_code").orderBy("month")
    planned_month = trunc(parse_registry_date(col("dateplanned")), "month")
    monthly_totals = (
        distinct_sites(
            records,
            "country_code",
            month=planned_month,
            connectors=site_connector_count(),
        )
        .filter(month.isNotNull())
        .groupBy("country_code", month)
        .agg(count("*").alias("sites"), F.sum("connectors").alias("connectors"))
        .withColumns(
            {
                "total_sites": F.sum("sites").over(country_window),
                "total_connectors": F.sum("connectors").over(country_window),
                "empty_months": zeroifnull(
                    months_between(lead(month).over(country_window), month).cast("int")
                    - 1
                ),
            }
        )
    )
    month_offset = col("later")
    return monthly_totals.withColumn(
        "later", explode(sequence(lit(0), "empty_months"))
    ).select(
        "country_code",
        add_months(month, month_offset).alias("month_start"),
        when(month_offset == 0, col("sites")).otherwise(0).alias("new_sites"),
        when(month_offset == 0, col("connectors")).otherwise(0).alias("new_connectors"),
        "total_sites",
        "total_connectors",
    )


@job
def connector_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the connector type mix by site creation year."""
    return plug_mix_by_year(SNAPSHOT.read(spark, data_dir))


@job
def network_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commissioning per country as a gap-filled monthly series with running totals."""
    return monthly_growth(SNAPSHOT.read(spark, data_dir))
