"""Select new fast charger locations to cover the most sites with none nearby (greedy maximum coverage)."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, count, desc, struct

from plugatlas.functions.equipment import site_fast_connector_count
from plugatlas.functions.sphere import grid_cell
from plugatlas.jobs import job
from plugatlas.operators.grids import GRID_CELL, to_adjacent_cells
from plugatlas.operators.records import distinct_sites_with_coordinates
from plugatlas.operators.summaries import create_literal_df
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize, materialize_with_metrics

# A selected cell covers 3 x 3 cells, so it can only reduce the marginal gain of cells in its 5 x 5 neighbourhood.
_CELLS_AFFECTED_BY_PICK = 25


def plan_upgrades(
    records: DataFrame, max_picks: int = 10, cells_per_degree: int = 16
) -> DataFrame:
    """Greedily select the cells that cover the most uncovered sites in their 3 x 3 neighbourhood.

    Spark ranks all cells by gain once. The picks before the last can reduce the gain of at most
    ``k = _CELLS_AFFECTED_BY_PICK * (max_picks - 1)`` cells, so the top ``k + 1`` always include an unaffected
    cell that outranks every cell below it. Selecting from these candidates on the driver therefore gives the
    exact greedy result without another pass over the data.
    """
    sites = distinct_sites_with_coordinates(
        records, is_fast=site_fast_connector_count() > 0
    ).withColumns(grid_cell(cells_per_degree))
    cells = materialize(
        sites.groupBy(*GRID_CELL).agg(
            count("*").alias("sites"), bool_or("is_fast").alias("is_fast")
        )
    )
    covered = to_adjacent_cells(cells.filter("is_fast"))
    uncovered, metrics = materialize_with_metrics(
        cells.join(covered, GRID_CELL, "left_anti"), sites=F.sum("sites")
    )
    candidates = (
        to_adjacent_cells(uncovered.withColumn("need", struct(*GRID_CELL, "sites")))
        .join(cells, GRID_CELL, "left_semi")
        .groupBy(*GRID_CELL)
        .agg(F.sum("sites").alias("gain"), collect_list("need").alias("needs"))
        .orderBy(desc("gain"), *GRID_CELL)
        .take(_CELLS_AFFECTED_BY_PICK * (max_picks - 1) + 1)
    )
    schema = "pick_no int, cell_y int, cell_x int, newly_served bigint, still_unserved bigint"
    return create_literal_df(
        records.sparkSession,
        _select_cells_greedily(candidates, metrics["sites"] or 0, max_picks),
        schema,
    )


def _select_cells_greedily(
    candidates: list[Row], uncovered_count: int, max_picks: int
) -> list[tuple[int, ...]]:
    plan, covered_cells = [], set()

    def marginal_gain(cell: Row) -> int:
        return sum(
            neighbour.sites
            for neighbour in cell.needs
            if neighbour not in covered_cells
        )

    while uncovered_count and len(plan) < max_picks:
        best_cell = min(
            candidates,
            key=lambda cell: (-marginal_gain(cell), cell.cell_y, cell.cell_x),
        )
        uncovered_count -= marginal_gain(best_cell)
        plan.append(
            (
                len(plan) + 1,
                best_cell.cell_y,
                best_cell.cell_x,
                marginal_gain(best_cell),
                uncovered_count,
            )
        )
        covered_cells.update(best_cell.needs)
    return plan


@job
def fast_upgrade_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten locations where a new fast charger would cover the most sites with none nearby."""
    return plan_upgrades(SNAPSHOT.read(spark, data_dir))
