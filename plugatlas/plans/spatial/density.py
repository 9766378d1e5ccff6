"""Map layers of site density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, floor, lit

from plugatlas.functions.equipment import site_connector_count
from plugatlas.functions.sphere import grid_cell
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites_with_coordinates
from plugatlas.sources.datasets import SNAPSHOT


def build_density_layers(
    records: DataFrame, zoom_levels: Sequence[int] = (1, 4, 16, 64)
) -> DataFrame:
    """Count sites, connectors and operators per grid cell at each zoom level, given in cells per degree.

    Sites are aggregated once on the finest grid, and coarser layers are rolled up from those totals.
    """
    max_zoom = max(zoom_levels)
    if any(max_zoom % zoom for zoom in zoom_levels):
        raise ValueError(f"Each of the zooms {zoom_levels} must divide the finest")
    scale = max_zoom / col("cells_per_degree")
    return (
        distinct_sites_with_coordinates(
            records, "operatorid", connectors=site_connector_count()
        )
        .withColumns(grid_cell(max_zoom))
        .groupBy("cell_y", "cell_x", "operatorid")
        .agg(count("*").alias("sites"), F.sum("connectors").alias("connectors"))
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(
            {
                axis: floor(col(axis) / scale).cast("int")
                for axis in ("cell_y", "cell_x")
            }
        )
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("sites").alias("sites"),
            F.sum("connectors").alias("connectors"),
            count_distinct("operatorid").alias("operators"),
        )
    )


@job
def site_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map layers of site and connector density at four zoom levels."""
    return build_density_layers(SNAPSHOT.read(spark, data_dir))
