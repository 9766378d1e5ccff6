"""Stratified sampling of sites for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites
from plugatlas.sources.datasets import SNAPSHOT


def sample_per_operator(
    records: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` sites per operator, with a ``weight`` that scales to the operator's total.

    The sites with the smallest hashes are selected, so the sample depends only on the ids and the seed. Each
    task keeps only its local top N before the shuffle, so large operators do not cause skew.
    """
    sites = distinct_sites(records, "operatorid")
    stratum_sizes = sites.groupBy(col("operatorid").alias("stratum")).agg(
        count("*").alias("operator_sites")
    )
    sample_window = Window.partitionBy("operatorid").orderBy(
        xxhash64(lit(seed), "site_id"), "site_id"
    )
    return (
        sites.withColumn("draw_no", row_number().over(sample_window))
        .filter(col("draw_no") <= sample_size)
        .join(stratum_sizes, col("operatorid").eqNullSafe(col("stratum")))
        .withColumn(
            "weight", col("operator_sites") / least("operator_sites", lit(sample_size))
        )
        .select("operatorid", "draw_no", "site_id", "operator_sites", "weight")
    )


@job
def site_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to ten sites per operator."""
    return sample_per_operator(SNAPSHOT.read(spark, data_dir))
