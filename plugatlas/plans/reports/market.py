"""Market share and concentration of charging site operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, try_divide, when

from plugatlas.functions.equipment import (
    TOTAL_KW_TYPE,
    site_connector_count,
    site_fast_connector_count,
    site_total_kw,
)
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize


def score_operators(records: DataFrame) -> DataFrame:
    """Return each operator's size and market share, labelled with the most frequent name among its sites."""
    measures = {
        "connectors": site_connector_count(),
        "fast_connectors": site_fast_connector_count(),
        "total_kw": site_total_kw(),
    }
    sums = [F.sum(name).alias(name) for name in measures]
    name_sort_key = when(col("operator").isNotNull(), struct(-col("sites"), "operator"))
    operator_totals = materialize(
        distinct_sites(records, "operatorid", "operator", **measures)
        .groupBy("operatorid", "operator")
        .agg(count("*").alias("sites"), *sums)
        .groupBy("operatorid")
        .agg(
            F.min(name_sort_key)["operator"].alias("operator_name"),
            F.sum("sites").alias("sites"),
            *sums
        )
    )
    total_connectors = operator_totals.agg(F.sum("connectors")).scalar()
    return operator_totals.withColumns(
        {
            "total_kw": col("total_kw").cast(TOTAL_KW_TYPE),
            "connector_share": try_divide("connectors", total_connectors),
        }
    )


def rank_operators(records: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each state's top operators by connector count, with the Herfindahl index over all its operators."""
    connectors = col("connectors")
    records_with_operator = records.filter(col("operatorid").isNotNull())
    operator_totals = (
        distinct_sites(
            records_with_operator,
            "state",
            "operatorid",
            connectors=site_connector_count(),
        )
        .groupBy("state", "operatorid")
        .agg(F.sum(connectors).alias("connectors"))
        .filter(connectors > 0)
    )
    market_stats = operator_totals.groupBy(col("state").alias("market")).agg(
        F.sum(connectors).alias("market_size"),
        (F.sum(connectors**2) / F.sum(connectors) ** 2).alias("concentration"),
    )
    # Spark optimises this filter into a per-task top-k before the shuffle.
    rank = row_number().over(
        Window.partitionBy("state").orderBy(connectors.desc(), "operatorid")
    )
    top_operators = operator_totals.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    return (
        top_operators.join(market_stats, col("state").eqNullSafe(col("market")))
        .withColumn("share", connectors / col("market_size"))
        .select("state", "place", "operatorid", "connectors", "share", "concentration")
    )


@job
def operator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operators by sites, connectors, fast connectors, installed power and market share."""
    return score_operators(SNAPSHOT.read(spark, data_dir))


@job
def top_operators_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three largest operators in each state and measure market concentration."""
    return rank_operators(SNAPSHOT.read(spark, data_dir))
