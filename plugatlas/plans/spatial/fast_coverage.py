"""Fast-charging coverage and long-distance connectivity between fast-charging areas."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, floor, lit, sequence

from plugatlas.functions.equipment import site_fast_connector_count
from plugatlas.functions.sphere import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    cell_centre,
    distance_km,
    grid_cell,
)
from plugatlas.jobs import job
from plugatlas.operators.grids import GRID_CELL
from plugatlas.operators.records import distinct_sites_with_coordinates
from plugatlas.operators.summaries import union_all
from plugatlas.sizing import broadcast_if_small
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize, materialize_with_metrics


def fast_sites(records: DataFrame) -> DataFrame:
    """Return sites that have coordinates and at least one fast connector, with their fast connector counts."""
    return distinct_sites_with_coordinates(
        records, fast_connectors=site_fast_connector_count()
    ).filter(col("fast_connectors") > 0)


def map_coverage(
    records: DataFrame,
    radius_km: float = 50,
    lat_bounds: tuple[int, int] = (24, 50),
    lon_bounds: tuple[int, int] = (-125, -67),
    cells_per_degree: int = 4,
) -> DataFrame:
    """Count fast-charging sites and fast connectors within the radius of each grid cell's centre.

    Each site is exploded to the few candidate cells that could be in range, which avoids a spatial join.
    The grid bounds must be at least ``radius_km`` from the poles and the antimeridian.
    """
    min_cos_lat = math.cos(math.radians(max(map(abs, lat_bounds))))
    max_lon_delta = math.degrees(
        math.asin(math.sin(radius_km / EARTH_RADIUS_KM) / min_cos_lat)
    )

    def explode_nearby_cells(coordinate_col: str, delta_deg: float) -> Column:
        bounds = (
            floor((col(coordinate_col) + offset) * cells_per_degree)
            for offset in (-delta_deg, delta_deg)
        )
        return explode(sequence(*bounds))

    def explode_cell_range(min_deg: int, max_deg: int) -> Column:
        return explode(
            sequence(
                lit(min_deg * cells_per_degree), lit(max_deg * cells_per_degree - 1)
            )
        )

    centre = (cell_centre(col(axis), cells_per_degree) for axis in GRID_CELL)
    covered_cells = (
        fast_sites(records)
        .withColumn(
            "cell_y", explode_nearby_cells("latitude", radius_km / KM_PER_DEGREE)
        )
        .withColumn("cell_x", explode_nearby_cells("longitude", max_lon_delta))
        .filter(distance_km(col("latitude"), col("longitude"), *centre) <= radius_km)
        .groupBy(*GRID_CELL)
        .agg(
            count("*").alias("fast_sites"),
            F.sum("fast_connectors").alias("fast_connectors"),
        )
    )
    grid_rows = records.sparkSession.range(1, numPartitions=1).select(
        explode_cell_range(*lat_bounds).alias("cell_y")
    )
    grid = grid_rows.withColumn("cell_x", explode_cell_range(*lon_bounds))
    return (
        grid.join(covered_cells, GRID_CELL, "left")
        .fillna(0)
        .withColumn("is_gap", col("fast_sites") == 0)
    )


def count_hops(
    records: DataFrame,
    range_km: float = 400,
    starts: int = 5,
    cells_per_degree: int = 2,
) -> DataFrame:
    """Compute the minimum number of hops of up to ``range_km`` from any source cell to each fast-charging cell.

    Runs a multi-source breadth-first search from the ``starts`` cells with the most fast-charging sites.
    The nodes are cells, so the grid bounds the graph size regardless of the number of sites.
    """
    gridded_sites = fast_sites(records).withColumns(grid_cell(cells_per_degree))
    cells = materialize(
        gridded_sites.groupBy(*GRID_CELL).agg(count("*").alias("fast_sites"))
    )
    sources = (
        cells.orderBy(desc("fast_sites"), *GRID_CELL)
        .limit(starts)
        .select(*GRID_CELL, lit(0).alias("hops"))
    )
    visited = []
    pending = cells.join(sources, GRID_CELL, "left")
    while True:
        pending, metrics = materialize_with_metrics(
            pending, reached=count("hops"), cells=count("*")
        )
        if metrics["reached"] in (0, metrics["cells"]):
            return union_all([*visited, pending])
        frontier = pending.filter(col("hops").isNotNull())
        unvisited = pending.filter(col("hops").isNull())
        visited.append(frontier)
        pending = _expand_frontier(
            frontier, metrics["reached"], unvisited, range_km, cells_per_degree
        )


def _expand_frontier(
    frontier: DataFrame,
    frontier_size: int,
    unvisited: DataFrame,
    range_km: float,
    cells_per_degree: int,
) -> DataFrame:
    """Set ``hops`` for unvisited cells within range of the frontier, using the grid row as the join key."""
    # Include one extra row because the cell centres of the north pole's row lie beyond the pole.
    rows_in_range = math.floor(range_km / KM_PER_DEGREE * cells_per_degree) + 1
    origins = frontier.select(
        col("cell_y").alias("from_y"),
        col("cell_x").alias("from_x"),
        (col("hops") + 1).alias("hops"),
        explode(
            sequence(col("cell_y") - rows_in_range, col("cell_y") + rows_in_range)
        ).alias("to_y"),
    )
    origins = broadcast_if_small(origins, frontier_size * (2 * rows_in_range + 1))
    centres = (
        cell_centre(col(name), cells_per_degree)
        for name in (*GRID_CELL, "from_y", "from_x")
    )
    join_condition = (col("cell_y") == col("to_y")) & (
        distance_km(*centres) <= range_km
    )
    return (
        unvisited.drop("hops")
        .join(origins, join_condition, "left")
        .select(*unvisited.columns)
        .distinct()
    )


@job
def fast_charging_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fast-charging coverage within 50 km of each grid point and flag the gaps."""
    return map_coverage(SNAPSHOT.read(spark, data_dir))


@job
def fast_corridor_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the charging stops from the main centres to each fast-charging area; null if unreachable."""
    return count_hops(SNAPSHOT.read(spark, data_dir))
