"""Exact weighted quantiles for large groups, without sorting an entire group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, lead, lit


def find_weighted_splits(df: DataFrame) -> DataFrame:
    """Find the split point in each group where the cumulative weight is closest to the target.

    Each row has a ``group`` and non-negative integer ``position`` and ``weight`` columns, along with its group's
    target weight (``goal``) and bucket width (``step``). A histogram identifies the bucket in which the target
    is reached, and only that bucket's positions are sorted. With sqrt(n) buckets, no task sorts more than about
    sqrt(n) values per group.

    Returns ``group``, ``goal`` and ``cut``; rows with ``position < cut`` fall below the split. Rows with the same
    position are never separated, and groups with zero total weight are omitted. One row per group is broadcast,
    so the caller must bound the number of groups.
    """
    bucketed = df.withColumn("bucket", expr("position div step"))
    target_buckets = _find_weight_crossing(
        bucketed.withColumn("before", lit(0)), "bucket"
    ).select("group", "bucket", "before")
    crossings = _find_weight_crossing(
        bucketed.join(broadcast(target_buckets), ["group", "bucket"]), "position"
    )
    is_below = col("before") + col("weight") / 2 <= col("goal")
    return crossings.select(
        "group", "goal", (col("position") + is_below.cast("long")).alias("cut")
    )


def _find_weight_crossing(df: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` at which each group's cumulative weight exceeds ``goal``, clamped to the first or last key."""
    totals = (
        df.filter("weight > 0")
        .groupBy("group", "goal", "before", key)
        .agg(F.sum("weight").alias("weight"))
    )
    window = Window.partitionBy("group").orderBy(key)
    cumulative = totals.withColumns(
        {
            "before": col("before") + F.sum("weight").over(window) - col("weight"),
            "is_first": lag(key).over(window).isNull(),
            "is_last": lead(key).over(window).isNull(),
        }
    )
    return cumulative.filter(
        "(is_first OR before <= goal) AND (is_last OR goal < before + weight)"
    )
