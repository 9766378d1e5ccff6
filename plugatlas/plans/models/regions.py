"""Cluster sites into compact service regions using k-means on latitude and longitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, when

from plugatlas.jobs import job
from plugatlas.operators.clustering import (
    Point,
    fit_centres,
    nearest_centre,
    squared_distances,
    weighted_means,
)
from plugatlas.operators.records import (
    COORDINATE_COLUMNS,
    distinct_sites_with_coordinates,
)
from plugatlas.operators.summaries import create_literal_df
from plugatlas.sizing import broadcast_if_small, add_codegen_barrier
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize_with_count

# Cell size, in degrees, of the grid used to initialize the cluster centres.
SEED_GRID_STEP = 0.25

MAX_ITERATIONS = 200


def cluster_into_regions(
    records: DataFrame, num_regions: int = 16, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return the region id and centroid for each site with coordinates. A region's id is its lowest site id.

    The centres are initialized on a coarse grid, then refined on the exact coordinates until no region is
    empty and the fraction of sites closer to another region's centroid is at most ``tolerance``.
    """
    sites = distinct_sites_with_coordinates(records)
    points, num_points = materialize_with_count(
        sites.groupBy(*COORDINATE_COLUMNS).agg(
            F.count("*").alias("sites"), F.min("site_id").alias("first_site")
        )
    )
    initial_centres = fit_centres(
        points, COORDINATE_COLUMNS, col("sites"), num_regions, SEED_GRID_STEP, seed
    ) or [(0.0, 0.0)]
    centres, regions = _run_kmeans(
        points, initial_centres, min(num_regions, num_points), tolerance
    )
    schema = (
        "number int, region_id bigint, centre_latitude double, centre_longitude double"
    )
    region_lookup = broadcast_if_small(
        create_literal_df(records.sparkSession, regions, schema), len(regions)
    )
    assignments = sites.select(
        "site_id", nearest_centre(COORDINATE_COLUMNS, centres).alias("number")
    )
    return assignments.join(region_lookup, "number", "left").drop("number")


def _run_kmeans(
    points: DataFrame, centres: list[Point], num_regions: int, tolerance: float
) -> tuple[list[Point], list[Row]]:
    """Run k-means iterations, reseeding empty clusters, until the reassignment rate is within ``tolerance``."""
    for _ in range(MAX_ITERATIONS):
        regions = _summarize_regions(points, centres)
        updated_centres = [(region.latitude, region.longitude) for region in regions]
        if len(regions) < num_regions:
            updated_centres += _select_new_centres(
                points, updated_centres, num_regions - len(regions)
            )
        elif (
            not regions
            or _reassignment_rate(points, centres, updated_centres) <= tolerance
        ):
            return centres, regions
        centres = updated_centres
    raise RuntimeError(f"The regions have not settled after {MAX_ITERATIONS} passes")


def _summarize_regions(points: DataFrame, centres: Sequence[Point]) -> list[Row]:
    """Return the lowest site id and the weighted centroid of each non-empty cluster."""
    regions = points.groupBy(nearest_centre(COORDINATE_COLUMNS, centres))
    return sorted(
        regions.agg(
            F.min("first_site"), *weighted_means(COORDINATE_COLUMNS, col("sites"))
        ).collect()
    )


def _reassignment_rate(
    points: DataFrame, centres: Sequence[Point], updated_centres: Sequence[Point]
) -> float:
    """Return the fraction of sites that would change region under ``updated_centres``."""
    assignments = add_codegen_barrier(
        points.withColumn("number", nearest_centre(COORDINATE_COLUMNS, centres))
    )
    is_reassigned = col("number") != nearest_centre(COORDINATE_COLUMNS, updated_centres)
    return assignments.agg(
        F.sum(when(is_reassigned, col("sites")).otherwise(0)) / F.sum("sites")
    ).first()[0]


def _select_new_centres(
    points: DataFrame, centres: Sequence[Point], count: int
) -> list[Point]:
    """Return the ``count`` points with the largest weighted squared distance to their nearest centre."""
    cost = col("sites") * array_min(squared_distances(COORDINATE_COLUMNS, centres))
    return (
        points.orderBy(cost.desc(), *COORDINATE_COLUMNS)
        .select(*COORDINATE_COLUMNS)
        .take(count)
    )


@job
def service_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sites with coordinates into 16 compact service regions and compute each region's centroid."""
    return cluster_into_regions(SNAPSHOT.read(spark, data_dir))
