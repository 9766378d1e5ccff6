"""Detect charging hubs as dense site clusters of any shape (DBSCAN on patches, as in Gan and Tao, SIGMOD 2015)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from plugatlas.jobs import job
from plugatlas.operators.components import connected_components
from plugatlas.operators.proximity import (
    group_points_into_patches,
    label_sites,
    join_within_radius,
)
from plugatlas.operators.records import (
    COORDINATE_COLUMNS,
    distinct_sites_with_coordinates,
)
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize


def find_hubs(
    records: DataFrame, radius_km: float = 0.25, min_neighbours: int = 3
) -> DataFrame:
    """Assign a DBSCAN ``role`` and hub to each site with coordinates.

    A ``core`` site has at least ``min_neighbours`` neighbours. Each connected component of core sites forms a hub,
    identified by its lowest core site id. A ``border`` site takes the lowest hub id among its core neighbours.
    All core sites in a patch are neighbours, so the graph has one node per patch and scales with area, not density.
    """
    sites = distinct_sites_with_coordinates(records)
    points = _with_core_flag(
        group_points_into_patches(sites, radius_km), radius_km, min_neighbours
    )
    core_points = points.filter("is_core")
    node_cols = ["node", "is_core"]
    core_nodes = core_points.select(*COORDINATE_COLUMNS, col("node").alias("other"))
    neighbours = join_within_radius(
        points.select(*COORDINATE_COLUMNS, *node_cols),
        core_nodes,
        radius_km,
        by=["other"],
    )
    # Edges between core patches are symmetric, so keep only one direction.
    edges = materialize(
        neighbours.filter("NOT is_core OR node < other")
        .drop(*COORDINATE_COLUMNS)
        .distinct()
    )

    initial_labels = core_points.groupBy("node").agg(F.min("point_id").alias("label"))
    core_labels = connected_components(initial_labels, edges.filter("is_core"))
    candidate_labels = edges.filter("NOT is_core").join(
        core_labels.toDF("other", "label"), "other"
    )
    border_labels = candidate_labels.groupBy(*node_cols).agg(
        F.min("label").alias("label")
    )
    node_labels = border_labels.unionByName(
        core_labels.withColumn("is_core", lit(True))
    )
    role = (
        when(col("label").isNull(), "outside")
        .when(col("is_core"), "core")
        .otherwise("border")
    )
    return label_sites(sites, points, node_labels).select(
        "site_id",
        role.alias("role"),
        col("label").alias("hub_id"),
        col("label_sites").alias("hub_sites"),
    )


def _with_core_flag(
    points: DataFrame, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Add ``is_core`` and ``node``, which is the patch id for core points and the point id otherwise.

    Every point in a patch with more than ``min_neighbours`` sites is core, so only sparse patches need a radius search.
    """
    sparse_points = points.filter(col("patch_sites") <= min_neighbours).select(
        "point_id", *COORDINATE_COLUMNS
    )
    neighbours = join_within_radius(
        sparse_points,
        points.select(*COORDINATE_COLUMNS, "sites"),
        radius_km,
        {"sites": F.sum},
    )
    with_counts = points.join(
        neighbours.groupBy("point_id").agg(F.sum("sites").alias("in_reach")),
        "point_id",
        "left",
    )
    is_core = coalesce("in_reach", "patch_sites") > min_neighbours
    node = when(is_core, col("patch_id")).otherwise(col("point_id"))
    return materialize(
        with_counts.select(
            *COORDINATE_COLUMNS,
            "point_id",
            "sites",
            is_core.alias("is_core"),
            node.alias("node")
        )
    )


@job
def charging_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify charging hubs as dense clusters of sites across all operators."""
    return find_hubs(SNAPSHOT.read(spark, data_dir))
