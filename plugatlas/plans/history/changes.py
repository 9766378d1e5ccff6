"""Detect changes in sites, volume, power and ownership between snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    stack,
    try_divide,
    when,
)

from plugatlas.functions.equipment import site_connector_count
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites, deduplicate_connections_by_id
from plugatlas.operators.snapshots import join_previous_snapshot, get_adjacent_snapshots
from plugatlas.schemas import SITE_RECORD
from plugatlas.sources.datasets import HISTORY

COMPARED_FIELDS = sorted(set(SITE_RECORD.names) - {"id"})


def diff_snapshots(history: DataFrame) -> DataFrame:
    """Build a change feed of the sites ``added``, ``removed`` or ``changed`` in each snapshot after the first."""
    snapshot_at = col("snapshot_at")
    previous_at = col("previous_snapshot_at")
    next_at = col("next_snapshot_at")
    site_window = Window.partitionBy("site_id").orderBy(snapshot_at)
    changed_fields = (
        when(~lag(name).over(site_window).eqNullSafe(col(name)), name)
        for name in COMPARED_FIELDS
    )
    site_diffs = distinct_sites(history, "snapshot_at", *COMPARED_FIELDS).select(
        "site_id",
        snapshot_at,
        lag(snapshot_at).over(site_window).alias("seen_before"),
        lead(snapshot_at).over(site_window).alias("seen_after"),
        concat_ws(",", *changed_fields).alias("fields"),
    )
    is_added = ~previous_at.eqNullSafe(col("seen_before"))
    is_changed = (previous_at == col("seen_before")) & (col("fields") != "")
    upsert = (
        snapshot_at,
        when(is_added, "added").when(is_changed, "changed"),
        when(is_changed, col("fields")),
    )
    deletion = (
        next_at,
        when(~next_at.eqNullSafe(col("seen_after")), "removed"),
        lit(None),
    )
    events = stack(lit(2), *upsert, *deletion).alias(
        "snapshot_at", "change_kind", "changed_fields"
    )
    return (
        site_diffs.join(get_adjacent_snapshots(history, "snapshot_at"), "snapshot_at")
        .select("site_id", events)
        .filter(col("change_kind").isNotNull())
        .select("snapshot_at", "site_id", "change_kind", "changed_fields")
    )


def check_volumes(
    history: DataFrame, min_sites: int = 5, max_loss_percent: int = 20
) -> DataFrame:
    """Compare each state's site count with the previous snapshot and flag likely incomplete extracts."""
    current = col("sites")
    previous = col("previous_sites")
    sites = distinct_sites(history, "snapshot_at", "state")
    site_counts = sites.groupBy("snapshot_at", "state").agg(count("*").alias("sites"))
    return (
        join_previous_snapshot(site_counts, "snapshot_at", "state", "sites")
        .fillna(0, ["sites", "previous_sites"])
        .select(
            "snapshot_at",
            "state",
            current,
            previous,
            try_divide(current - previous, previous).alias("change_ratio"),
            (
                (previous >= min_sites)
                & (100 * (previous - current) > max_loss_percent * previous)
            ).alias("alert"),
        )
    )


def find_power_changes(history: DataFrame) -> DataFrame:
    """Find changes in each connection's power, skipping snapshots where the connection or its power is missing."""
    connection_window = Window.partitionBy("site_id", "connection_id").orderBy(
        "snapshot_at"
    )
    return (
        deduplicate_connections_by_id(history, ["power_kw"], "snapshot_at")
        .filter(col("power_kw").isNotNull())
        .select(
            "site_id",
            "connection_id",
            "snapshot_at",
            lag("snapshot_at").over(connection_window).alias("previous_at"),
            lag("power_kw").over(connection_window).alias("old_kw"),
            col("power_kw").alias("new_kw"),
        )
        .filter(col("old_kw") != col("new_kw"))
        .withColumn(
            "direction",
            when(col("new_kw") > col("old_kw"), "upgrade").otherwise("downgrade"),
        )
    )


def find_operator_transfers(history: DataFrame) -> DataFrame:
    """Count site transfers and the connectors involved for each pair of previous and new operators."""
    with_operator = history.filter(col("operatorid").isNotNull())
    site_window = Window.partitionBy("site_id").orderBy("snapshot_at")
    return (
        distinct_sites(
            with_operator,
            "snapshot_at",
            to_operatorid=col("operatorid"),
            connectors=site_connector_count(),
        )
        .withColumn("from_operatorid", lag("to_operatorid").over(site_window))
        .filter(col("from_operatorid") != col("to_operatorid"))
        .groupBy("from_operatorid", "to_operatorid")
        .agg(
            count("*").alias("transfers"),
            count_distinct("site_id").alias("sites"),
            F.sum("connectors").alias("connectors"),
            F.min("snapshot_at").alias("first_at"),
            F.max("snapshot_at").alias("last_at"),
        )
    )


@job
def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a feed of added, removed and changed sites from consecutive full snapshots."""
    return diff_snapshots(HISTORY.read(spark, data_dir))


@job
def snapshot_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incomplete extracts by flagging states whose site count fell over 20% since the previous snapshot."""
    return check_volumes(HISTORY.read(spark, data_dir))


@job
def connection_power_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track equipment power upgrades and downgrades across snapshots."""
    return find_power_changes(HISTORY.read(spark, data_dir))


@job
def operator_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize site and connector transfers between operators."""
    return find_operator_transfers(HISTORY.read(spark, data_dir))
