"""An adaptive global grid index that recursively subdivides dense cells.

A spatial join on a fixed grid compares all points in neighboring cells, which is quadratic in dense areas such as
city centers. This index splits cells with too many points and stores the bounding box of each child. A search
descends only into children that cannot be pruned, and compares points only in small cells.

Cells are cubes in the coordinate space of ``sphere.to_cartesian``. Points should be deduplicated, since splitting
cannot separate identical points. The shape of the tree affects search cost but never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from plugatlas.functions.sphere import to_cartesian
from plugatlas.operators.summaries import union_all
from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.scratch import materialize_with_metrics

AXES = ["x", "y", "z"]
CELL_INDEX_COLUMNS = ["x_cell", "y_cell", "z_cell"]
CELL_KEYS = [*CELL_INDEX_COLUMNS, "level"]

# Each split divides a cell into four along every axis.
_SPLIT_BITS = 2


def with_cartesian_position(points: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` columns computed from ``latitude`` and ``longitude``."""
    return points.withColumns(to_cartesian(col("latitude"), col("longitude")))


def cell_at(root_km: float, level: int | str) -> dict[str, Column]:
    """Return the key columns of the cell containing each row's position. ``level`` is a constant or a column name."""
    indices = (
        expr(f"floor({axis} / {root_km!r}D * shiftleft(1L, {_SPLIT_BITS} * {level}))")
        for axis in AXES
    )
    return dict(zip(CELL_KEYS, [*indices, expr(str(level))]))


def min_squared_distance_sql(bbox: str) -> str:
    """Build SQL for the squared distance from a row's position to the nearest point of a bounding box."""
    return _squared_norm_sql(
        f"greatest({bbox}.{{axis}}_min - {{axis}}, {{axis}} - {bbox}.{{axis}}_max, 0D)"
    )


def max_squared_distance_sql(bbox: str) -> str:
    """Build SQL for the squared distance from a row's position to the farthest corner of a bounding box."""
    return _squared_norm_sql(
        f"greatest({{axis}} - {bbox}.{{axis}}_min, {bbox}.{{axis}}_max - {{axis}})"
    )


def squared_distance_sql(prefix: str) -> str:
    """Build SQL for the squared distance from a row's position to the coordinate columns with the given prefix."""
    # This is the hot path of every search, and multiplication is several times faster than pow.
    return " + ".join(
        f"({prefix}{axis} - {axis}) * ({prefix}{axis} - {axis})" for axis in AXES
    )


def _squared_norm_sql(axis_template: str) -> str:
    return " + ".join(f"pow({axis_template.format(axis=axis)}, 2)" for axis in AXES)


class CellTree:
    """A spatial index over points with Cartesian coordinates, partitioned by the columns in ``same``.

    A cell is dense if it contains more than ``leaf_points`` points. Each pass scans ``stride`` levels for dense
    cells, down to ``max_depth``. With no dense cells, the tree is a uniform grid with cell size ``root_km``.
    """

    def __init__(
        self,
        points: DataFrame,
        root_km: float,
        leaf_points: int,
        max_depth: int,
        stride: int,
        same: Sequence[str] = (),
    ):
        self.key = [*CELL_KEYS, *same]
        self._points = points
        self._root_km = root_km
        self._same = list(same)
        self._crowded, self.depth = self._find_crowded(leaf_points, max_depth, stride)
        self._splits = self._describe_splits() if self.depth else []

    def members(self) -> DataFrame:
        """Return one row for each point and tree cell containing it, with an ``is_leaf`` flag for the cell."""
        if not self.depth:
            return self._points.withColumns(
                {**cell_at(self._root_km, 0), "is_leaf": lit(True)}
            )
        parent_keys = [*(f"parent_{name}" for name in CELL_KEYS), *self._same]
        return (
            self._at_levels(self._points, 0, self.depth)
            .withColumns(dict(zip(parent_keys, _parent_cell())))
            .join(
                self._crowded.toDF(*parent_keys).withColumn("in_tree", lit(True)),
                parent_keys,
                "left",
            )
            .filter(col("in_tree") | (col("level") == 0))
            .join(self._crowded.withColumn("is_split", lit(True)), self.key, "left")
            .select(
                *self._points.columns,
                *CELL_KEYS,
                col("is_split").isNull().alias("is_leaf"),
            )
        )

    def descend(
        self, queries: DataFrame, level: int, children_sql: str = "parts"
    ) -> DataFrame:
        """Expand each query in a dense cell at ``level`` into that cell's children.

        ``children_sql`` is a SQL expression that may filter the ``parts`` array of children. The result has a
        ``part`` column with the child's bounding box, point count and a representative point. It is null for
        queries that did not descend.
        """
        expanded = queries.join(self._splits[level], self.key, "left")
        expanded = expanded.withColumn("part", explode_outer(expr(children_sql))).drop(
            "parts"
        )
        return expanded.withColumns(
            {name: expr(f"coalesce(part.{name}, {name})") for name in CELL_KEYS}
        )

    def _at_levels(
        self, points: DataFrame, first_level: int, last_level: int
    ) -> DataFrame:
        exploded = points.withColumn(
            "level", explode(sequence(lit(first_level), lit(last_level)))
        )
        return exploded.withColumns(cell_at(self._root_km, "level"))

    def _find_crowded(
        self, leaf_points: int, max_depth: int, stride: int
    ) -> tuple[DataFrame, int]:
        """Return the dense cells across all levels and the number of levels that contain any."""
        results = []
        total_cells = 0
        depth = 0
        active_points = self._points
        for first_level in range(0, max_depth, stride):
            last_level = min(first_level + stride, max_depth) - 1
            point_counts = (
                self._at_levels(active_points, first_level, last_level)
                .groupBy(*self.key)
                .count()
            )
            dense_cells, metrics = materialize_with_metrics(
                point_counts.filter(col("count") > leaf_points).drop("count"),
                cells=count("*"),
                depth=F.max("level") + 1,
            )
            results.append(dense_cells)
            total_cells = total_cells + metrics["cells"]
            depth = metrics["depth"] or depth
            if depth <= last_level:
                break
            keyed_points = self._points.withColumns(cell_at(self._root_km, last_level))
            active_points = keyed_points.join(
                broadcast_if_small(dense_cells, metrics["cells"]), self.key, "left_semi"
            )
        return broadcast_if_small(union_all(results), total_cells), depth

    def _describe_splits(self) -> list[DataFrame]:
        """Return one DataFrame of dense cells per level, with up to 64 child summaries per cell in ``parts``."""
        summary = struct(
            *CELL_KEYS,
            count("*").alias("points"),
            *(F.min(axis).alias(f"{axis}_min") for axis in AXES),
            *(F.max(axis).alias(f"{axis}_max") for axis in AXES),
            *(min_by(axis, xxhash64(*AXES)).alias(axis) for axis in AXES),
        )
        children = (
            self.members()
            .filter(col("level") > 0)
            .groupBy(*self.key)
            .agg(summary.alias("part"))
        )
        level_filters = {
            f"level_{level}": col("level") == level for level in range(self.depth)
        }
        splits, child_counts = materialize_with_metrics(
            children.groupBy(*_parent_cell(), *self._same).agg(
                collect_list("part").alias("parts")
            ),
            **{
                name: F.sum(when(condition, size("parts")))
                for name, condition in level_filters.items()
            },
        )
        return [
            broadcast_if_small(splits.filter(condition), child_counts[name])
            for name, condition in level_filters.items()
        ]


def _parent_cell() -> list[Column]:
    return [
        *(shiftright(name, _SPLIT_BITS).alias(name) for name in CELL_INDEX_COLUMNS),
        (col("level") - 1).alias("level"),
    ]
