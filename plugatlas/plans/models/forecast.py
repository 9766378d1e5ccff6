"""Top-down forecast of new sites per state and month.

Most states add too few sites a month to estimate their own trend or seasonality. Both are therefore estimated
for the whole network, and the forecast is allocated by each state's historical share. All months since the
first site are used, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    element_at,
    lit,
    month,
    posexplode,
    when,
    zeroifnull,
)

from plugatlas.functions.times import parse_registry_date
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites
from plugatlas.plans.models.learning import FIRST_TEST_YEAR
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize

# Annual decay factors: one for the network trend, and one for state shares and seasonality, which are more
# stable but estimated from fewer sites.
TREND_DECAY, SHARE_DECAY = 0.7, 0.9


def forecast_new_sites(
    records: DataFrame,
    year: int = FIRST_TEST_YEAR,
    trend_decay: float = TREND_DECAY,
    share_decay: float = SHARE_DECAY,
) -> DataFrame:
    """Return actual and forecast new sites per month of ``year``, for each state with sites before that year."""
    month_offset = col("month")
    site_count = col("sites")
    created_at = parse_registry_date(col("datecreated"))
    sites = distinct_sites(
        records, "state", month=(F.year(created_at) - year) * 12 + month(created_at) - 1
    )
    counts = materialize(
        sites.filter(month_offset < 12)
        .groupBy("state", month_offset)
        .agg(count("*").alias("sites"))
    )

    totals = dict(
        counts.filter(month_offset < 0).groupBy(month_offset).sum("sites").collect()
    )
    history = np.zeros(-12 * (min(totals, default=-1) // 12))
    history[list(totals)] = list(totals.values())
    smoothed = smooth_bulk_imports(history)
    weighted = smoothed * share_decay ** (np.arange(len(history))[::-1] / 12)
    site_weights = weighted / np.maximum(history, 1) / (weighted.sum() or 1)

    state_stats = counts.groupBy("state").agg(
        zeroifnull(
            F.sum(
                when(
                    month_offset < 0,
                    site_count * element_at(lit(site_weights), month_offset),
                )
            )
        ).alias("share"),
        array(
            *(
                F.sum(when(month_offset == i, site_count).otherwise(0))
                for i in range(12)
            )
        ).alias("actual"),
        bool_or(month_offset < 0).alias("has_history"),
    )
    state_months = state_stats.filter("has_history").select(
        "*", posexplode("actual").alias("month", "actual_sites")
    )
    return state_months.select(
        "state",
        add_months(lit(date(year, 1, 1)), month_offset).alias("month_start"),
        "actual_sites",
        (
            col("share")
            * lit(forecast_next_year(smoothed, trend_decay, share_decay))[month_offset]
        ).alias("forecast_sites"),
    )


def smooth_bulk_imports(monthly_counts: np.ndarray) -> np.ndarray:
    """Replace spikes in the monthly counts with the centred 13-month rolling median."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(monthly_counts, 6, mode="reflect"), 13
    )
    medians = np.median(windows, axis=1)
    return np.where(
        monthly_counts > 1.5 * medians + 4 * np.sqrt(medians + 1),
        np.maximum(medians, 1),
        monthly_counts,
    )


def forecast_next_year(
    monthly_counts: np.ndarray,
    trend_decay: float = TREND_DECAY,
    season_decay: float = SHARE_DECAY,
) -> np.ndarray:
    """Forecast the next 12 months from whole years of history, using a log-linear trend and fixed seasonality.

    The trend is a least-squares fit to the log of the yearly counts, weighted by count and recency. Adding 0.5
    to each count avoids log(0), and the slope is regularized so that a few sites cannot imply a steep trend.
    """
    by_year = monthly_counts.reshape(-1, 12)
    yearly_counts = by_year.sum(axis=1) + 0.5
    age = np.arange(len(by_year), 0, -1)
    weights = yearly_counts * trend_decay**age
    mean_age, mean_log = (
        np.average(values, weights=weights) for values in (age, np.log(yearly_counts))
    )
    slope = np.sum(weights * (age - mean_age) * np.log(yearly_counts)) / (
        np.sum(weights * (age - mean_age) ** 2) + 1
    )
    seasonality = season_decay**age @ by_year + 5
    return (
        max(np.exp(mean_log - slope * mean_age) - 0.5, 0)
        * seasonality
        / seasonality.sum()
    )


@job
def site_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly new sites for 2023 from prior years, and return them with the actuals."""
    return forecast_new_sites(SNAPSHOT.read(spark, data_dir))
