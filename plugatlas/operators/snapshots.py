"""Helpers for comparing consecutive snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lit,
    posexplode,
    sort_array,
    stack,
    unix_micros,
)

from plugatlas.functions.times import from_micros


def list_snapshot_times(history: DataFrame) -> list[datetime]:
    """Return the distinct snapshot timestamps in ascending order."""
    distinct_times = history.select(unix_micros("snapshot_at")).distinct()
    return sorted(from_micros(micros) for (micros,) in distinct_times.collect())


def get_adjacent_snapshots(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return one row per distinct ``snapshot_col`` value, with its ``previous_`` and ``next_`` values.

    The global aggregate stays small: there is one value per registry extract regardless of its site count,
    and each task deduplicates its values before the shuffle.
    """
    snapshots = df.agg(sort_array(collect_set(snapshot_col)).alias("all"))
    return snapshots.select(
        "all", posexplode("all").alias("place", snapshot_col)
    ).select(
        snapshot_col,
        get("all", col("place") - 1).alias(f"previous_{snapshot_col}"),
        get("all", col("place") + 1).alias(f"next_{snapshot_col}"),
    )


def join_previous_snapshot(
    df: DataFrame, snapshot_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Pair each key's ``value_col`` with its ``previous_`` value, for every snapshot after the first.

    ``df`` must have one row per snapshot and key. As in a null-safe full outer join, a key present in only
    one of the two snapshots gets null on the other side, and null keys match each other.
    """
    prev_snapshot = col(f"previous_{snapshot_col}")
    next_snapshot = col(f"next_{snapshot_col}")
    null = lit(None)
    with_adjacent = df.join(get_adjacent_snapshots(df, snapshot_col), snapshot_col)
    stacked_cols = (
        snapshot_col,
        f"previous_{snapshot_col}",
        value_col,
        f"previous_{value_col}",
    )
    as_current = (col(snapshot_col), prev_snapshot, col(value_col), null)
    as_previous = (next_snapshot, col(snapshot_col), null, col(value_col))
    return (
        with_adjacent.select(
            key_col, stack(lit(2), *as_current, *as_previous).alias(*stacked_cols)
        )
        .filter(col(snapshot_col).isNotNull() & prev_snapshot.isNotNull())
        .groupBy(snapshot_col, prev_snapshot, key_col)
        .agg(*(F.max(name).alias(name) for name in stacked_cols[2:]))
    )
