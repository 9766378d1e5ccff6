"""Audit power ratings that are inconsistent with the electrical data or match no charging speed band."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from plugatlas.functions.equipment import charging_speed, derive_power_kw, is_positive
from plugatlas.jobs import job
from plugatlas.operators.records import all_connections, count_connectors
from plugatlas.sources.datasets import SNAPSHOT


def audit_ratings(
    records: DataFrame, min_ratio: float = 0.7, max_ratio: float = 1.3
) -> DataFrame:
    """Return connections whose ratio of stated to derived power (voltage times current) is out of range.

    The filter is highly selective, so deduplication runs after it to minimize the shuffle.
    """
    connections = all_connections(
        records, ["connection_id", "voltage", "amps", "phase", "powerkw"]
    )
    return (
        connections.withColumns(
            {"stated_kw": col("powerkw"), "expected_kw": derive_power_kw()}
        )
        .withColumn("ratio", try_divide("stated_kw", "expected_kw"))
        .filter(
            is_positive(col("stated_kw")) & ~col("ratio").between(min_ratio, max_ratio)
        )
        .select(
            "site_id",
            "connection_no",
            "connection_id",
            "stated_kw",
            "expected_kw",
            "ratio",
        )
        .distinct()
    )


def find_band_gaps(records: DataFrame) -> DataFrame:
    """Count the connectors and sites for each power rating and power type that matches no speed band."""
    connections = all_connections(records, ["connectors", "power_kw", "power_type"])
    return count_connectors(
        connections.filter(charging_speed().isNull()).distinct(),
        "power_kw",
        "power_type",
    )


@job
def electrical_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connections whose stated power is inconsistent with their voltage, current and phase."""
    return audit_ratings(SNAPSHOT.read(spark, data_dir))


@job
def speed_band_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the power ratings that fall between speed bands, with their connector and site counts."""
    return find_band_gaps(SNAPSHOT.read(spark, data_dir))
