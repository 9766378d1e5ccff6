"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, VLDB 2012).

A query's ranking depends only on its direction, and angular distance is a metric. Queries and candidates are
assigned to the Voronoi cell of the nearest pivot by angle. Applying the triangle inequality to small per-cell
summaries gives a lower bound on the k-th score of the queries in each cell.

Smaller cells give tighter bounds but increase candidate replication. Neighboring cells are therefore grouped,
a candidate is replicated only to groups where it could meet a cell's lower bound, and each group is processed
in tiles of bounded size.

Pruning depends on how clustered the data is. No exact bound can prune uniformly distributed directions; in that
case the join compares every query with every candidate, one tile at a time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    bitwise_not,
    col,
    cos,
    count,
    desc,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from plugatlas.llm.corpus import bounded_sample, read_table
from plugatlas.llm.vectors import (
    to_list_array,
    to_matrix,
    l2_normalize,
    is_finite,
    deduplicate_by_id,
)
from plugatlas.sizing import repartition_by_key
from plugatlas.storage.scratch import materialize_with_metrics

# The driver holds only a sample of the queries, the pivots, and O(k) summary rows per pivot.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 32
LOTS_PER_WITNESS = 4
MIN_GROUPS, PIVOTS_PER_GROUP = 8, 8

# Element budget for each side of a tile, which keeps memory use independent of the vector dimension.
TILE_QUERY_NUMBERS = 1 << 21
TILE_CANDIDATE_NUMBERS = 1 << 23

# Angular margin added to every bound, well above any floating-point rounding error.
_TOLERANCE = 1e-5

# Query and candidate batch sizes for scoring a tile.
_STRIP, _BLOCK = 256, 4096

# Spark integer types by bit width.
_INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}

# Number of non-vector columns in a tile row: the ID and the three tile keys.
_KEY_COLUMNS = 4

_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to the integer floor(scale * x). Return null unless all components are finite."""
    return when(
        is_finite(vector), transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    tile_queries: int | None = None,
    tile_candidates: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``embedding``. Self-matches are excluded by ID, and ties are broken
    by the smaller ID. Scores are exact and saturate at the int64 limits. Tile sizes are derived from the vector
    dimension unless specified, and never affect the result.

    Rows with a null ID, vector or component are ignored, and rows are deduplicated by ID. A zero or empty vector
    scores zero against everything. The result is empty if either input is empty.
    """
    queries, query_count, query_width = _prepare_vectors(queries)
    candidates, _, candidate_width = _prepare_vectors(candidates)
    width = max(query_width, candidate_width, 1)
    # Budget for each query's k results as well.
    tile_queries = tile_queries or math.ceil(
        TILE_QUERY_NUMBERS / (width + _KEY_COLUMNS + k)
    )
    tile_candidates = tile_candidates or math.ceil(
        TILE_CANDIDATE_NUMBERS / (width + _KEY_COLUMNS)
    )
    group_count = min(
        max(math.ceil(query_count / tile_queries), MIN_GROUPS), MAX_PIVOTS
    )
    pivot_count = min(group_count * PIVOTS_PER_GROUP, MAX_PIVOTS)
    grouped, replicated = replicate_by_pivots(
        queries, candidates, k, width, pivot_count, group_count
    )

    query_slices = _slice_counts(grouped, group_count, tile_queries)
    candidate_slices = _slice_counts(replicated, group_count, tile_candidates)
    keys = ("group", "query_slice", "candidate_slice")
    query_tiles = _replicate_to_tiles(
        grouped, ("query_slice", query_slices), ("candidate_slice", candidate_slices)
    )
    candidate_tiles = _replicate_to_tiles(
        replicated, ("candidate_slice", candidate_slices), ("query_slice", query_slices)
    )
    tiles = (
        repartition_by_key(query_tiles, *keys)
        .groupBy(*keys)
        .cogroup(repartition_by_key(candidate_tiles, *keys).groupBy(*keys))
    )
    tile_top_k = tiles.applyInArrow(
        lambda left, right: _compute_tile_top_k(left, right, k, width),
        "query_id long, vec_id long, score long",
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def replicate_by_pivots(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    width: int,
    pivot_count: int,
    group_count: int = MIN_GROUPS,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group``, and replicate each candidate to every ``group`` where it may be in the top k."""
    sample = bounded_sample(queries, "vec_id", pivot_count * SAMPLE_PER_PIVOT).toArrow()
    pivots = _choose_pivots(
        l2_normalize(to_matrix(sample["embedding"], width)), pivot_count
    )
    # The first pivots are the farthest apart, so use them as the group centers.
    cell_to_group = (
        _pivot_angles(pivots, pivots[:group_count]).argmin(axis=1).astype(np.int32)
    )

    @arrow_udf("struct<cell:bigint,group:int,angle:double,norm:double>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, width)
        angles = _pivot_angles(l2_normalize(matrix), pivots)
        cells = angles.argmin(axis=1)
        columns = [
            cells,
            cell_to_group[cells],
            angles.min(axis=1),
            np.linalg.norm(matrix, axis=1),
        ]
        return pa.StructArray.from_arrays(columns, ["cell", "group", "angle", "norm"])

    def with_cell(df: DataFrame) -> DataFrame:
        return df.withColumn("place", assign_cells("embedding")).select(
            "vec_id", "embedding", "place.*"
        )

    # All candidates tie for a zero query vector, so none can be pruned from its cell.
    radius = F.max(when(col("norm") > 0, col("angle")).otherwise(math.pi))
    radii = with_cell(queries).groupBy("cell").agg(radius.alias("radius")).toArrow()
    # Use k + 1 because the query itself may be one of the candidates used to compute the bound.
    bounds = _CellBounds(
        pivots,
        cell_to_group,
        radii,
        _select_bound_candidates(with_cell(candidates), k + 1),
        k + 1,
    )

    @arrow_udf("array<int>")
    def find_target_groups(vectors: pa.Array) -> pa.Array:
        return bounds.groups_in_need(to_matrix(vectors, width))

    replicated = candidates.select(
        "vec_id", "embedding", explode(find_target_groups("embedding")).alias("group")
    )
    return with_cell(queries).select("vec_id", "embedding", "group"), replicated


def _select_bound_candidates(candidates: DataFrame, wanted: int) -> pa.Table:
    """For each cell and ID hash bucket, select the candidate with the largest projection onto the cell's pivot.

    Any set of distinct candidates gives a valid lower bound, and these are close to optimal. Unlike a ranking,
    this uses map-side aggregation, so skewed cells cost no more than others.
    """
    bucket = pmod(xxhash64("vec_id"), LOTS_PER_WITNESS * wanted)
    best = F.max(struct((col("norm") * cos("angle")).alias("reach"), "angle", "norm"))
    return (
        candidates.groupBy("cell", bucket)
        .agg(best.alias("best"))
        .select("cell", "best.angle", "best.norm")
        .toArrow()
    )


class _CellBounds:
    """A score lower bound per query cell, met by at least ``wanted`` candidates for every unit query in the cell."""

    def __init__(
        self,
        pivots: np.ndarray,
        cell_to_group: np.ndarray,
        radii: pa.Table,
        candidates: pa.Table,
        wanted: int,
    ):
        radii = radii.take(np.argsort(cell_to_group[radii["cell"].to_numpy()]))
        cells = radii["cell"].to_numpy()
        self.groups, self.first_cells = np.unique(
            cell_to_group[cells], return_index=True
        )
        self.pivots = pivots[cells]
        self.radii = radii["radius"].to_numpy() + _TOLERANCE
        self.floors = np.full(len(cells), -np.inf)
        candidate_cells, angles, norms = (
            candidates[name].to_numpy() for name in ("cell", "angle", "norm")
        )
        if len(candidates) >= wanted:
            for cell, pivot_angles in enumerate(_pivot_angles(self.pivots, pivots)):
                max_angles = np.minimum(
                    self.radii[cell] + pivot_angles[candidate_cells] + angles, np.pi
                )
                self.floors[cell] = np.partition(
                    norms * (np.cos(max_angles) - _TOLERANCE), -wanted
                )[-wanted]

    def groups_in_need(self, matrix: np.ndarray) -> pa.ListArray:
        min_angles = np.maximum(
            _pivot_angles(l2_normalize(matrix), self.pivots) - self.radii, 0
        )
        upper_bounds = np.linalg.norm(matrix, axis=1, keepdims=True) * np.cos(
            min_angles
        )
        group_mask = np.logical_or.reduceat(
            upper_bounds >= self.floors, self.first_cells, axis=1
        )
        return to_list_array(
            self.groups[np.nonzero(group_mask)[1]], group_mask.sum(axis=1)
        )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the valid, deduplicated vectors and downcast them to the smallest integer type that fits.

    Returns the DataFrame, its row count and the maximum vector dimension.
    """
    materialized, metrics = materialize_with_metrics(
        deduplicate_by_id(vectors.filter(is_finite(col("embedding"))), "embedding"),
        vectors=count("*"),
        width=F.max(size("embedding")),
        magnitude=F.max(
            greatest(array_max("embedding"), bitwise_not(array_min("embedding")))
        ),
    )
    bits = min(
        bits
        for bits in _INTEGER_TYPES
        if bits > (metrics["magnitude"] or 0).bit_length()
    )
    downcast = materialized.withColumn(
        "embedding", col("embedding").cast(f"array<{_INTEGER_TYPES[bits]}>")
    )
    return downcast, metrics["vectors"], metrics["width"] or 0


def _pivot_angles(unit_vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(unit_vectors @ pivots.T, -1, 1))


def _choose_pivots(
    sample: np.ndarray, pivot_count: int, iterations: int = 4
) -> np.ndarray:
    """Choose unit-length pivots from a sample by farthest-first traversal, then refine with spherical k-means."""
    sample = sample[sample.any(axis=1)]
    if not len(sample):
        return np.eye(1, sample.shape[1])
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    while len(selected) < pivot_count and max_similarity.min() < 1 - _TOLERANCE:
        selected.append(sample[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, sample @ selected[-1])
    pivots = np.array(selected)
    for _ in range(iterations):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (sample @ pivots.T).argmax(axis=1), sample)
        pivots = np.where(sums.any(axis=1, keepdims=True), l2_normalize(sums), pivots)
    return pivots


def _slice_counts(df: DataFrame, group_count: int, slice_rows: int) -> Column:
    """Return a column with the number of slices required for each row's group."""
    group_sizes = dict(df.groupBy("group").count().collect())
    counts = [
        max(math.ceil(group_sizes.get(group, 0) / slice_rows), 1)
        for group in range(group_count)
    ]
    return from_json(lit(str(counts)), "array<bigint>")[col("group")]


def _replicate_to_tiles(
    df: DataFrame, this_side: tuple[str, Column], other_side: tuple[str, Column]
) -> DataFrame:
    """Hash each row to one slice on its side of the join, and replicate it for every slice on the other side."""
    (this_name, this_count), (other_name, other_count) = this_side, other_side
    sliced = df.withColumn(this_name, pmod(xxhash64("vec_id"), this_count))
    return sliced.withColumn(other_name, explode(sequence(lit(0), other_count - 1)))


def _compute_tile_top_k(
    queries: pa.Table, candidates: pa.Table, k: int, width: int
) -> pa.Table:
    """Find each query's top ``k + 1`` candidates within a tile, then drop self-matches."""
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        to_matrix(table["embedding"], width, np.int64)
        for table in (queries, candidates)
    )
    results = [np.empty((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if len(candidate_matrix) else 0, _STRIP):
        ids, scores = _running_top_k(
            query_matrix[start : start + _STRIP], candidate_matrix, candidate_ids, k + 1
        )
        results.append(
            np.stack(
                [
                    query_ids[start : start + _STRIP].repeat(ids.shape[1]),
                    ids.ravel(),
                    scores.ravel(),
                ]
            )
        )
    top_k = np.concatenate(results, axis=1)
    return pa.table(
        list(top_k[:, top_k[0] != top_k[1]]), ["query_id", "vec_id", "score"]
    )


def _running_top_k(
    queries: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and scores of each query's top ``k`` candidates in input order. Ties favor earlier candidates."""
    ids = scores = np.empty((len(queries), 0), np.int64)
    for start in range(0, len(candidates), _BLOCK):
        new_ids = candidate_ids[start : start + _BLOCK]
        new_scores = _exact_inner_products(queries, candidates[start : start + _BLOCK])
        if scores.shape[1] == k:
            improves_top_k = (new_scores > scores.min(axis=1, keepdims=True)).any(
                axis=0
            )
            new_ids = new_ids[improves_top_k]
            new_scores = new_scores[:, improves_top_k]
        ids, scores = np.hstack(
            [ids, np.broadcast_to(new_ids, new_scores.shape)]
        ), np.hstack([scores, new_scores])
        mask = _top_k_mask(scores, min(k, scores.shape[1]))
        ids, scores = (
            values[mask].reshape(len(queries), -1) for values in (ids, scores)
        )
    return ids, scores


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clipped to the int64 range.

    Uses float64 when the product of the norms is small enough for every partial sum to be exact, and falls back
    to arbitrary-precision integers for the remaining pairs.
    """
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    products = left_float @ right_float.T
    left_norms = np.linalg.norm(left_float, axis=1)
    right_norms = np.linalg.norm(right_float, axis=1)
    if left_norms.max() * right_norms.max() < 2**52:
        return products.astype(np.int64)
    needs_bigint = np.outer(left_norms, right_norms) >= 2**52
    scores = np.where(needs_bigint, 0, products).astype(np.int64)
    for row in np.flatnonzero(needs_bigint.any(axis=1)):
        exact = right[needs_bigint[row]].astype(object) @ left[row].astype(object)
        scores[row, needs_bigint[row]] = np.clip(
            exact, _INT64_INFO.min, _INT64_INFO.max
        )
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores in each row, breaking ties by lowest column index."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, with all vectors quantised to steps of 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
