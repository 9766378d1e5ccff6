"""Exact radius search that avoids enumerating all pairs in dense areas.

Probes are joined to targets on the leaves of a ``CellTree``. In sparse areas a leaf is much wider than the search
sphere, so most probes are shuffled once, and the small cells within their radius are only exploded after the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from plugatlas.functions.sphere import chord_km
from plugatlas.operators.cell_tree import (
    AXES,
    CELL_KEYS,
    CELL_INDEX_COLUMNS,
    CellTree,
    cell_at,
    min_squared_distance_sql,
    squared_distance_sql,
    max_squared_distance_sql,
    with_cartesian_position,
)
from plugatlas.operators.records import COORDINATE_COLUMNS
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import broadcast_if_small, add_codegen_barrier, repartition_by_key
from plugatlas.storage.scratch import materialize, materialize_with_count

# A cell with more targets than this is split.
LEAF_POINTS = 4096

# A leaf with more searches than this is salted across multiple tasks.
SEARCHES_PER_SLICE = 50_000

_PATCH_LEVEL = 3

Aggregations = Mapping[str, Callable[[str], Column]]


def _root_km(radius_km: float) -> float:
    """Return the root cell width: about 16 search diameters, so that a patch's diagonal fits within the radius."""
    return 16 * 2.01 * chord_km(radius_km)


def group_points_into_patches(
    sites: DataFrame, radius_km: float, same: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate sites into distinct points and assign each point to a patch.

    A patch is a cell small enough that all its points are within the radius of each other. ``point_id`` and
    ``patch_id`` are the minimum site id per point and per patch; ``sites`` and ``patch_sites`` are the site counts.
    """
    points = sites.groupBy(*COORDINATE_COLUMNS, *same).agg(
        F.min("site_id").alias("point_id"), count("*").alias("sites")
    )
    points_with_cells = (
        with_cartesian_position(materialize(points))
        .withColumns(cell_at(_root_km(radius_km), _PATCH_LEVEL))
        .drop(*AXES)
    )
    patch_keys = [*CELL_INDEX_COLUMNS, *same]
    patches = points_with_cells.groupBy(*patch_keys).agg(
        F.min("point_id").alias("patch_id"),
        F.sum("sites").alias("patch_sites"),
        count("*").alias("points"),
    )
    joined = skew_join(
        points_with_cells,
        patches.filter("points > 1").drop("points"),
        patch_keys,
        "patch_sites",
        "left",
    )
    patch_cols = {
        "patch_id": coalesce("patch_id", "point_id"),
        "patch_sites": coalesce("patch_sites", "sites"),
    }
    return materialize(joined.withColumns(patch_cols).drop(*CELL_KEYS))


def label_sites(
    sites: DataFrame, points: DataFrame, labels: DataFrame, same: Sequence[str] = ()
) -> DataFrame:
    """Assign each site the ``label`` of its grouped point, if any, and the site count per label (``label_sites``).

    The other columns of ``labels`` are join keys into ``points`` that identify the labeled node (a group of
    points). They are included in the result. Sites may be heavily skewed by label, node or point.
    """
    node_keys = labels.drop("label").columns
    nodes = materialize(
        points.groupBy(*node_keys)
        .agg(F.sum("sites").alias("node_sites"))
        .join(labels, node_keys)
    )
    label_sizes = nodes.groupBy("label").agg(F.sum("node_sites").alias("label_sites"))
    nodes = skew_join(nodes, label_sizes, ["label"], "label_sites")
    # A single-site point's id is its site id, so only shared points need a join on coordinates.
    point_keys = [*COORDINATE_COLUMNS, *same]
    single_sites = points.filter("sites = 1").select(
        col("point_id").alias("site_id"), *node_keys
    )
    colocated_sites = skew_join(
        sites,
        points.filter("sites > 1").select(*point_keys, "sites", *node_keys),
        point_keys,
        "sites",
    )
    return skew_join(
        single_sites.unionByName(colocated_sites.select(*single_sites.columns)),
        nodes,
        node_keys,
        "node_sites",
        "left",
    )


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_km: float,
    aggregations: Aggregations | None = None,
    by: Sequence[str] = (),
    same: Sequence[str] = (),
) -> DataFrame:
    """Join each probe to the targets that are within the radius and match it on the ``same`` columns.

    Each result row represents one target or a whole cell of targets inside the radius. It contains the probe's
    columns, the target columns in ``by``, and the target columns in ``aggregations``, aggregated over the cell.
    Every matching target is covered by exactly one row per probe, so aggregating again by probe gives exact
    totals. Only targets near the search boundary are checked individually.

    Without ``aggregations``, the search only needs to report each patch within the radius, so it stops at the
    first guaranteed match in a dense patch. The ``by`` columns must then be constant within a patch.
    """
    reach, root_km, aggregations = (
        chord_km(radius_km),
        _root_km(radius_km),
        aggregations or {},
    )
    tree = CellTree(
        with_cartesian_position(targets),
        root_km,
        LEAF_POINTS,
        max_depth=12,
        stride=2,
        same=same,
    )
    searches = _assign_root_cells(with_cartesian_position(probes), reach, root_km)
    searches = _traverse_tree(searches, tree, reach, one_hit_per_patch=not aggregations)

    # In a flat grid the level is constant, and Spark cannot reuse a partitioning with a constant among its keys.
    cell_keys = tree.key if tree.depth else [*CELL_INDEX_COLUMNS, *same]
    members = tree.members()
    leaf_keys = [*cell_keys, "slice"]
    leaf_searches = searches.filter("NOT is_whole").select(
        *probes.columns, *(name for name in CELL_KEYS if name in cell_keys)
    )
    leaf_searches, leaf_targets = _salt_and_repartition(
        leaf_searches, members.filter("is_leaf"), cell_keys
    )
    candidates = with_cartesian_position(leaf_searches).join(
        _aggregate_leaves(leaf_targets, leaf_keys, root_km, aggregations, by).hint(
            "merge"
        ),
        leaf_keys,
    )
    value_cols = (
        nvl2("target", f"target.{name}", f"bunch.{name}").alias(name)
        for name in aggregations
    )
    leaf_matches = _explode_within_radius(candidates, reach).select(
        *probes.columns, *(f"bunch.{name}" for name in by), *value_cols
    )
    if tree.depth < _PATCH_LEVEL:
        return leaf_matches
    cells = members.filter(col("level") >= _PATCH_LEVEL).groupBy(*tree.key, *by)
    cells = materialize_with_count(
        cells.agg(lit(True).alias("is_whole"), *_build_aggregates(aggregations))
    )
    whole_cell_matches = searches.filter("is_whole").join(
        broadcast_if_small(*cells), [*tree.key, "is_whole"]
    )
    return leaf_matches.unionByName(whole_cell_matches.select(*leaf_matches.columns))


def _within_radius_sql(squared_distance: str, reach: float) -> str:
    return f"({squared_distance} <= {reach * reach!r}D)"


def _build_aggregates(aggregations: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def _assign_root_cells(probes: DataFrame, reach: float, root_km: float) -> DataFrame:
    """Replicate each probe to the root cells its search sphere may intersect (1.2 on average)."""
    for axis, index_col in zip(AXES, CELL_INDEX_COLUMNS):
        index_bounds = (
            floor((col(axis) + offset) / root_km) for offset in (-reach, reach)
        )
        probes = probes.withColumn(index_col, explode(sequence(*index_bounds)))
    return add_codegen_barrier(
        probes.withColumns({"level": lit(0), "is_whole": lit(False)})
    )


def _traverse_tree(
    searches: DataFrame, tree: CellTree, reach: float, one_hit_per_patch: bool
) -> DataFrame:
    """Descend into cells intersecting the search sphere, stopping at leaves and fully contained (``is_whole``) cells.

    Only patches and smaller cells are matched whole. Larger cells rarely fit, so are not worth pre-aggregating.
    """
    first_contained_sql = f"nullif(slice(filter(parts, box -> {_within_radius_sql(max_squared_distance_sql('box'), reach)}), 1, 1), array())"
    is_fully_contained = expr(
        f"is_whole OR (level >= {_PATCH_LEVEL} AND {_within_radius_sql(max_squared_distance_sql('part'), reach)}) IS TRUE"
    )
    for level in range(tree.depth):
        children_sql = (
            f"coalesce({first_contained_sql}, parts)"
            if one_hit_per_patch and level >= _PATCH_LEVEL
            else "parts"
        )
        searches = add_codegen_barrier(
            tree.descend(searches, level, f"if(is_whole, NULL, {children_sql})")
            .filter(
                f"part IS NULL OR {_within_radius_sql(min_squared_distance_sql('part'), reach)}"
            )
            .withColumn("is_whole", is_fully_contained)
            .drop("part")
        )
    return searches


def _salt_and_repartition(
    searches: DataFrame, targets: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by leaf and salt (``slice``), replicating a hot leaf's targets to every salt value."""
    salt_counts = searches.groupBy(*key).agg(
        ceil(count("*") / SEARCHES_PER_SLICE).alias("slices")
    )
    hot_leaves = broadcast_if_small(
        *materialize_with_count(salt_counts.filter("slices > 1"))
    )
    num_salts = coalesce("slices", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return repartition_by_key(
            df.join(hot_leaves, key, "left").withColumn("slice", salt).drop("slices"),
            *key,
            "slice",
        )

    hashed_salt = pmod(xxhash64(*searches.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return repartition_with_salt(searches, hashed_salt), repartition_with_salt(
        targets, all_salts
    )


def _aggregate_leaves(
    targets: DataFrame,
    leaf_keys: list[str],
    root_km: float,
    aggregations: Aggregations,
    by: Sequence[str],
) -> DataFrame:
    """Return one row per leaf, nesting its child cells (``parts``), their ``bunches`` and each bunch's ``targets``.

    A bunch groups targets with equal ``by`` values within a patch, or within a child cell if that is smaller.
    Child cells and bunches have bounding boxes, and bunches also have aggregates. Targets already partitioned by
    leaf are not shuffled again. A hash collision between cells only widens a box and does not affect the results.
    """
    bbox_aggs = {
        f"{axis}_{suffix}": agg_func
        for axis in AXES
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }
    levels = {
        "part_cell": "(level + 1)",
        "bunch_cell": f"greatest(level + 1, {_PATCH_LEVEL})",
    }
    return (
        targets.withColumns(
            {
                name: xxhash64(*cell_at(root_km, level).values())
                for name, level in levels.items()
            }
        )
        .withColumns(
            {
                f"{axis}_{suffix}": col(axis)
                for axis in AXES
                for suffix in ("min", "max")
            }
        )
        .groupBy("bunch_cell", "part_cell", *leaf_keys, *by)
        .agg(
            *_build_aggregates({**bbox_aggs, **aggregations}),
            collect_list(struct(*AXES, *aggregations)).alias("targets"),
        )
        .groupBy("part_cell", *leaf_keys)
        .agg(
            *_build_aggregates(bbox_aggs),
            collect_list(struct(*bbox_aggs, *by, *aggregations, "targets")).alias(
                "bunches"
            ),
        )
        .groupBy(*leaf_keys)
        .agg(collect_list(struct(*bbox_aggs, "bunches")).alias("parts"))
    )


def _explode_within_radius(candidates: DataFrame, reach: float) -> DataFrame:
    """Explode each search to every ``bunch`` and ``target`` in range. A fully contained bunch has a null target."""
    return (
        candidates.withColumn("part", explode_outer("parts"))
        .filter(_within_radius_sql(min_squared_distance_sql("part"), reach))
        .withColumn("bunch", explode_outer("part.bunches"))
        .filter(_within_radius_sql(min_squared_distance_sql("bunch"), reach))
        .withColumn(
            "target",
            expr(
                f"explode_outer(if({_within_radius_sql(max_squared_distance_sql('bunch'), reach)}, NULL, bunch.targets))"
            ),
        )
        .filter(
            f"target IS NULL OR {_within_radius_sql(squared_distance_sql('target.'), reach)}"
        )
    )
