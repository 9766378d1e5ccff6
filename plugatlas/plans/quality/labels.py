"""Consistency checks for operator names and current type codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from plugatlas.functions.equipment import POWER_TYPE_BY_CODE
from plugatlas.jobs import job
from plugatlas.operators.records import (
    all_connections,
    count_connectors,
    distinct_sites,
)
from plugatlas.operators.skew import skew_join
from plugatlas.sources.datasets import SNAPSHOT


def find_name_variants(records: DataFrame) -> DataFrame:
    """Return each operator's alternative spellings with its most frequent name. Ties go to the name that sorts first."""
    sites = distinct_sites(
        records, "operatorid", variant=col("operatorinfo.title")
    ).dropna()
    variant_counts = sites.groupBy("operatorid", "variant").agg(
        count("*").alias("sites")
    )
    operator_stats = variant_counts.groupBy("operatorid").agg(
        F.min(struct(-col("sites"), "variant"))["variant"].alias("usual_name"),
        F.sum("sites").alias("operator_sites"),
        count("*").alias("spellings"),
    )
    return (
        skew_join(variant_counts, operator_stats, ["operatorid"], "spellings")
        .filter(col("variant") != col("usual_name"))
        .select("operatorid", "variant", "usual_name", "sites", "operator_sites")
    )


def find_current_conflicts(records: DataFrame) -> DataFrame:
    """Count the connectors and sites for each inconsistent pair of current type code and power type."""
    code = col("currenttypeid")
    expected_type = lit(None)
    for known_code, power_type in POWER_TYPE_BY_CODE.items():
        expected_type = when(code == known_code, power_type).otherwise(expected_type)
    is_unknown_code = code.isNotNull() & expected_type.isNull()
    connections = all_connections(
        records, ["connectors", "currenttypeid", "power_type"]
    )
    conflicts = connections.filter(
        is_unknown_code | ~expected_type.eqNullSafe(col("power_type"))
    )
    return count_connectors(
        conflicts.distinct(),
        "currenttypeid",
        "power_type",
        expected_type.alias("type_of_code"),
    )


@job
def operator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name variants that cause the headline report to count an operator more than once."""
    return find_name_variants(SNAPSHOT.read(spark, data_dir))


@job
def current_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between the current type's code (source of the phase) and title (source of the power type)."""
    return find_current_conflicts(SNAPSHOT.read(spark, data_dir))
