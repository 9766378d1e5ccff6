"""Exact nearest-neighbor join with no distance limit, using branch and bound on a cell tree."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    row_number,
    struct,
    when,
)

from plugatlas.functions.sphere import EARTH_RADIUS_KM, KM_PER_DEGREE, distance_km
from plugatlas.operators.cell_tree import (
    AXES,
    CELL_KEYS,
    CellTree,
    cell_at,
    min_squared_distance_sql,
    squared_distance_sql,
    max_squared_distance_sql,
    with_cartesian_position,
)
from plugatlas.operators.records import COORDINATE_COLUMNS
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import broadcast_if_small, is_broadcastable, repartition_by_key
from plugatlas.storage.scratch import materialize, materialize_with_count

# A cell with more targets than this is split.
LEAF_POINTS = 64

# A cube of this size encloses the Earth, and sixteen splits reduce it to a few millimetres.
_ROOT_CELL_KM = 16_384.0
_MAX_TREE_DEPTH = 16

# Distances that round to the same millimetre tie, so a search keeps candidates up to 2 mm beyond its best match.
_MILLIMETRES_PER_KM = 1e6
_TOLERANCE_KM = 2e-6
_SQUARED_BOUND_SQL = f"(bound_km + {_TOLERANCE_KM}) * (bound_km + {_TOLERANCE_KM})"


def find_nearest_neighbor(sites: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each site's nearest target with a different ``site_id``, or null. Ties go to the smallest id."""
    # A site only excludes itself, so at most two targets per point can ever be selected.
    rank = row_number().over(Window.partitionBy(*COORDINATE_COLUMNS).orderBy("site_id"))
    eligible_targets = targets.select(
        "site_id", *COORDINATE_COLUMNS, rank.alias("rank")
    ).filter(col("rank") <= 2)
    eligible_targets, target_count = materialize_with_count(
        with_cartesian_position(eligible_targets)
    )

    # Search once per distinct point. Co-located sites are represented by the point's first target, if it has one.
    sites = sites.select("site_id", *COORDINATE_COLUMNS).filter(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    points = sites.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("site_id").alias("site_id"), F.count("*").alias("sites")
    )
    points = materialize(points.filter("site_id IS NOT NULL"))
    is_single_site = col("sites") == 1
    first_targets = eligible_targets.filter(col("rank") == 1).select(
        *COORDINATE_COLUMNS, col("site_id").alias("first_id")
    )
    shared_points = (
        points.filter(~is_single_site)
        .join(first_targets, COORDINATE_COLUMNS, "left")
        .withColumn("site_id", coalesce("first_id", "site_id"))
    )
    single_site_points = points.filter(is_single_site)
    shared_points = materialize(shared_points)
    neighbors = _search_nearest(
        shared_points.unionByName(single_site_points, allowMissingColumns=True),
        eligible_targets,
        target_count,
    )

    # A single-site point is queried under its own site id, so its result needs no coordinates to join back.
    query_points = shared_points.unionByName(
        single_site_points.drop(*COORDINATE_COLUMNS), allowMissingColumns=True
    )
    point_results = materialize(query_points.join(neighbors, "site_id", "left"))
    site_results = (
        point_results.filter(is_single_site)
        .select("site_id", "best")
        .unionByName(
            _expand_results_to_sites(point_results.filter(~is_single_site), sites)
        )
    )
    return site_results.select("site_id", "best.nearest_site_id", "best.distance_km")


def _expand_results_to_sites(point_results: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each point's result to its sites. Its first target, excluded from the search, can still match the others."""
    can_match_first = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("site_id")
    )
    best = least(
        "best", when(can_match_first, _candidate_struct(col("first_id"), lit(0.0)))
    )
    return skew_join(
        sites, point_results.drop("site_id"), COORDINATE_COLUMNS, "sites"
    ).select("site_id", best.alias("best"))


def _candidate_struct(target_id: Column, distance: Column) -> Column:
    """Build a candidate struct that sorts by rounded distance and then id, so the minimum is the best match."""
    distance_mm = floor(distance * _MILLIMETRES_PER_KM + 0.5).alias("millimetres")
    return struct(
        distance_mm, target_id.alias("nearest_site_id"), distance.alias("distance_km")
    )


def _search_nearest(sites: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Return the ``best`` candidate for each site that has one."""
    tree = CellTree(targets, _ROOT_CELL_KM, LEAF_POINTS, _MAX_TREE_DEPTH, stride=8)
    target_cols = (
        col(name).alias(f"target_{name}")
        for name in ("site_id", *COORDINATE_COLUMNS, *AXES)
    )
    leaf_targets = tree.members().filter("is_leaf").select(*CELL_KEYS, *target_cols)
    pairs = _find_candidate_leaves(sites, tree).withColumn(
        "limit_km", _surface_bound_km()
    )
    pairs = pairs.join(
        broadcast_if_small(leaf_targets, count, "shuffle_hash"), CELL_KEYS
    ).filter("target_site_id != site_id")
    distance = distance_km(
        *map(col, (*COORDINATE_COLUMNS, "target_latitude", "target_longitude"))
    )

    # Filtering on Cartesian coordinates is faster, but not worth shuffling the extra columns.
    if is_broadcastable(leaf_targets, count):
        candidates = pairs.filter(
            f"{squared_distance_sql('target_')} <= {_SQUARED_BOUND_SQL}"
        )
    else:
        latitude_diff_km = (
            F.abs(col("target_latitude") - col("latitude")) * KM_PER_DEGREE
        )
        candidates = pairs.filter(
            (latitude_diff_km <= col("limit_km")) & (distance <= col("limit_km"))
        )
    return candidates.groupBy("site_id").agg(
        F.min(_candidate_struct(col("target_site_id"), distance)).alias("best")
    )


def _surface_bound_km() -> Column:
    """Convert the search bound ``bound_km`` from a chord length to a great-circle distance, including tolerance."""
    diameter = 2 * EARTH_RADIUS_KM
    return (
        diameter * asin(least((col("bound_km") + _TOLERANCE_KM) / diameter, lit(1.0)))
        + _TOLERANCE_KM
    )


def _find_candidate_leaves(sites: DataFrame, tree: CellTree) -> DataFrame:
    """Pair each site with the leaves that may contain its nearest neighbor, with ``bound_km`` bounding the distance.

    At each level, a site is compared with one representative target (the witness) per nearby child cell. The
    nearest witness tightens the upper bound, and cells beyond the bound are pruned. A witness at the site's own
    position may be the site itself, so its cell only provides a bound if it contains a second target.
    """
    upper_bound_sql = f"sqrt(CASE WHEN witness > 0 THEN witness WHEN part.points > 1 THEN {max_squared_distance_sql('part')} END)"
    searches = with_cartesian_position(
        repartition_by_key(sites.select("site_id", *COORDINATE_COLUMNS), "site_id")
    )
    searches = searches.withColumns(
        {**cell_at(_ROOT_CELL_KM, 0), "gap": lit(0.0), "bound_km": lit(_ROOT_CELL_KM)}
    )
    for level in range(tree.depth):
        searches = (
            tree.descend(searches, level)
            .withColumn(
                "gap",
                expr(f"if(part IS NULL, gap, {min_squared_distance_sql('part')})"),
            )
            .filter(f"gap <= {_SQUARED_BOUND_SQL}")
            .withColumn("witness", expr(squared_distance_sql("part.")))
            .withColumn(
                "bound_km",
                expr(
                    f"min(least(bound_km, {upper_bound_sql})) OVER (PARTITION BY site_id)"
                ),
            )
            .filter(f"gap <= {_SQUARED_BOUND_SQL}")
        )
    return searches
