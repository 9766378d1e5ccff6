"""Reliability metrics for the registry's API and update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, zeroifnull

from plugatlas.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, to_utc_date
from plugatlas.jobs import job
from plugatlas.sources.datasets import API_RESPONSES, UPDATES
from plugatlas.sources.registry import parse_responses

# Arrival delays at which daily completeness is reported.
DELAY_THRESHOLDS = {
    "minute": MICROS_PER_MINUTE,
    "hour": MICROS_PER_HOUR,
    "day": 24 * MICROS_PER_HOUR,
}


def summarize_requests(responses: DataFrame) -> DataFrame:
    """Aggregate requests by run, country, status and verdict, with the lowest request id as a sample to inspect."""
    grouped = parse_responses(responses).groupBy(
        "run_at", "country_code", "status_code", "verdict"
    )
    return grouped.agg(
        count("*").alias("requests"),
        count_if("at_cap").alias("capped_requests"),
        zeroifnull(F.sum("record_count")).alias("records"),
        F.min("request_id").alias("first_request_id"),
    )


def profile_delays(updates: DataFrame) -> DataFrame:
    """Compute the fraction of updates received within each delay threshold, per modification date.

    An update received before its modification time indicates clock skew and is counted in ``early_updates``.
    """
    delay = col("delay")
    update_delays = updates.select(
        "update_id",
        to_utc_date(col("modified_at")).alias("edit_date"),
        (unix_micros("received_at") - unix_micros("modified_at")).alias("delay"),
    ).distinct()
    return update_delays.groupBy("edit_date").agg(
        count("*").alias("updates"),
        count_if(delay < 0).alias("early_updates"),
        *(
            (count_if(delay <= threshold) / count("*")).alias(f"share_within_{name}")
            for name, threshold in DELAY_THRESHOLDS.items()
        ),
        (F.max(delay) / MICROS_PER_HOUR).alias("max_delay_hours"),
    )


@job
def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingestion run by country, status and response verdict, to help diagnose failed runs."""
    return summarize_requests(API_RESPONSES.read(spark, data_dir))


@job
def feed_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure update arrival delays, which determine how long daily figures remain provisional."""
    return profile_delays(UPDATES.read(spark, data_dir))
