"""Exact near-duplicate detection for embeddings, using a subspace similarity join based on the pigeonhole principle.

Unit vectors with a cosine similarity of at least t have a squared distance of at most 2 - 2t. If their coordinates
are split into blocks, at least one block contributes no more than its proportional share of that bound. A random
rotation first spreads the variance evenly across the blocks. Each block is range-joined on a grid, and the
candidate pairs from all blocks are verified against the cosine similarity of the original vectors.

Each pair is assigned to the first block in which it is in range, and within that block to the grid cell containing
its midpoint. It is therefore verified exactly once, and a tile can emit link counts and a spanning forest instead
of every pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    greatest,
    inline,
    least,
    lit,
    log2,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plugatlas.llm.corpus import read_table
from plugatlas.llm.links import UnionFind, count_slices, assign_tiles
from plugatlas.llm.vectors import (
    to_list_array,
    to_matrix,
    l2_normalize,
    is_finite,
    deduplicate_by_id,
)
from plugatlas.operators.components import connected_components
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import repartition_by_key
from plugatlas.storage.scratch import materialize, materialize_with_metrics

BLOCK_WIDTH = 8

# Rotated coordinates are quantized to steps of 1 / _QUANTIZATION_SCALE. Their squared distances are then exact in
# float32, so all tasks agree on which task owns a pair.
_QUANTIZATION_SCALE = 2048

# A cell id packs one signed byte per axis.
_AXIS_VALUES = 256 ** np.arange(BLOCK_WIDTH, dtype=np.int64)

# Number of rows processed at a time when sweeping a tile.
_CHUNK_ROWS = 256


class Subspaces:
    """Random rotation, block layout and grid for a given vector dimension and cosine similarity threshold."""

    def __init__(self, width: int, threshold: float, seed: int):
        self.width, self.threshold = width, threshold
        self.blocks = math.ceil(width / BLOCK_WIDTH)
        padded_dim = self.blocks * BLOCK_WIDTH
        self.rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(padded_dim, padded_dim))
        ).Q[:width]
        # Quantization changes a coordinate difference by at most one step per axis.
        self.radius = math.ceil(
            _QUANTIZATION_SCALE * math.sqrt((2 - 2 * threshold) / self.blocks)
            + math.sqrt(BLOCK_WIDTH)
        )
        self.cell_width = max(2 * self.radius, _QUANTIZATION_SCALE // 64)

    def rotate(self, vectors: pa.Array) -> pa.Array:
        points = np.rint(
            l2_normalize(to_matrix(vectors, self.width))
            @ self.rotation
            * _QUANTIZATION_SCALE
        ).astype(np.int16)
        return to_list_array(points.ravel(), np.full(len(points), points.shape[1]))

    def cells(self, points: pa.Array, n_axes: pa.Array) -> pa.Array:
        """Return each block's cells within half the radius of a point, as only they can contain a pair's midpoint."""
        axis_mask = np.arange(BLOCK_WIDTH) < n_axes.to_numpy()[:, None]
        offsets = (
            np.arange(1 << axis_mask.sum(axis=1).max())[:, None]
            >> np.arange(BLOCK_WIDTH)
            & 1
        )
        assignments = []
        for block, block_points in enumerate(self._by_block(points, np.int64)):
            base_cell, remainder = np.divmod(block_points, self.cell_width)
            direction = np.where(2 * remainder < self.cell_width, -1, 1)
            boundary_dist = np.where(
                axis_mask,
                np.minimum(remainder, self.cell_width - remainder),
                self.radius,
            )
            row, offset_idx = np.nonzero(
                4.0 * boundary_dist**2 @ offsets.T <= self.radius**2
            )
            cells = (
                (base_cell * axis_mask)[row] + direction[row] * offsets[offset_idx]
            ) @ _AXIS_VALUES
            assignments.append(np.stack([row, np.full(len(row), block), cells]))
        row, block, cell = np.concatenate(assignments, axis=1)
        order = np.argsort(row, kind="stable")
        cell_keys = pa.StructArray.from_arrays(
            [block[order], cell[order]], ["block", "cell"]
        )
        return to_list_array(cell_keys, np.bincount(row, minlength=len(points)))

    def join_tile(self, tile: pa.Table) -> pa.Table:
        """Self-join a tile, returning each linked ``node`` with its linked vector count and local component root."""
        block, cell, n_axes, low, high = (
            tile[name][0].as_py() for name in ("block", "cell", "axes", "low", "high")
        )
        points = self._by_block(tile["point"], np.float32)
        # The last axis is the last one added to the grid, so sweeping along it prunes the most candidates.
        order = np.argsort(points[block, :, -1])
        points = points[:, order]
        unit_vectors = l2_normalize(to_matrix(tile["embedding"], self.width))[order]
        nodes, copies, slices = (
            tile[name].to_numpy()[order] for name in ("node", "copies", "slice")
        )
        sweep_coords = points[block, :, -1]

        union_find = UnionFind(len(nodes))
        link_counts = np.zeros(len(nodes), np.int64)
        for start in range(0, len(nodes), _CHUNK_ROWS):
            rows = np.arange(start, min(start + _CHUNK_ROWS, len(nodes)))
            columns = np.arange(
                start,
                np.searchsorted(
                    sweep_coords, sweep_coords[rows[-1]] + self.radius, side="right"
                ),
            )
            left, right = self._verified_pairs(
                points, unit_vectors, block, rows, columns
            )
            coord_sums = (
                points[block, left, :n_axes] + points[block, right, :n_axes]
            ).astype(np.int64)
            is_owned = (
                coord_sums // (2 * self.cell_width) @ _AXIS_VALUES[:n_axes] == cell
            )
            is_owned &= (slices[left] != slices[right]) | (low == high)
            left, right = left[is_owned], right[is_owned]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.link(left, right)
        linked = link_counts > 0
        return pa.table(
            {
                "node": nodes[linked],
                "other": nodes[union_find.roots[linked]],
                "links": link_counts[linked],
            }
        )

    def _verified_pairs(
        self,
        points: np.ndarray,
        unit_vectors: np.ndarray,
        block: int,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that meet the similarity threshold and are in range in this block but no earlier one."""
        pairs = self._in_range(points[block], rows, columns) & (rows[:, None] < columns)
        row_mask = pairs.any(axis=1)
        column_mask = pairs.any(axis=0)
        pairs = pairs[row_mask][:, column_mask]
        rows = rows[row_mask]
        columns = columns[column_mask]
        pairs &= unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold
        for earlier_block in points[:block]:
            if not pairs.any():
                break
            pairs &= ~self._in_range(earlier_block, rows, columns)
        left, right = np.nonzero(pairs)
        return rows[left], columns[right]

    def _in_range(
        self, points: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        left, right = points[rows], points[columns]
        return (right**2).sum(axis=1) - 2 * left @ right.T <= self.radius**2 - (
            left**2
        ).sum(axis=1, keepdims=True)

    def _by_block(self, points: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
        matrix = to_matrix(points, self.blocks * BLOCK_WIDTH, dtype)
        return matrix.reshape(len(points), self.blocks, BLOCK_WIDTH).swapaxes(0, 1)


def group_near_duplicates(
    vectors: DataFrame,
    threshold: float,
    *,
    cell_rows: int = 2048,
    slice_rows: int = 8192,
    seed: int = 0
) -> DataFrame:
    """Link vectors with the same ``label`` and cosine similarity >= ``threshold``, and find their connected components.

    Returns one row per ``vec_id`` with ``n_links``, the number of directly linked vectors; ``component_id``, the
    smallest id in its component; and ``kept``, true for the vector with that id. A label's grid gains an axis each
    time its row count doubles beyond ``cell_rows``. Neither ``cell_rows`` nor ``slice_rows`` affects the result.

    Vectors that are null, zero or non-finite, or that have a null label, are never linked. Identical vectors are
    deduplicated before the join and all count as linked to each other. Duplicate ids count once, and null ids are
    dropped.
    """
    embedding = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite(embedding)
        & exists(embedding, lambda x: x != 0)
    )
    # Use two hashes, since a single 64-bit hash would collide across billions of vectors.
    digest = struct(*(xxhash64(lit(salt), "label", embedding) for salt in range(2)))
    hashed = materialize(
        deduplicate_by_id(vectors, "embedding", "label").withColumn(
            "digest", when(is_valid, digest)
        )
    )
    by_digest = hashed.filter(col("digest").isNotNull()).groupBy(
        "digest", "label", "embedding"
    )
    nodes, metrics = materialize_with_metrics(
        by_digest.agg(F.min("vec_id").alias("node"), count("*").alias("copies")),
        width=F.max(size(embedding)),
    )

    subspaces = Subspaces(metrics["width"] or 1, threshold, seed)
    links = materialize(
        _range_join(nodes.drop("digest"), subspaces, cell_rows, slice_rows)
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        link_counts.select("node", col("node").alias("label")), links
    )
    node_stats = nodes.select("digest", "node", "copies").join(
        link_counts.join(components, "node"), "node", "left"
    )
    duplicates = node_stats.select(
        "digest",
        "copies",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("label", "node").alias("component_id"),
    ).filter("n_links > 0")

    component_id = coalesce("component_id", "vec_id")
    return skew_join(
        hashed.select("vec_id", "digest"), duplicates, ["digest"], "copies", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _range_join(
    nodes: DataFrame, subspaces: Subspaces, cell_rows: int, slice_rows: int
) -> DataFrame:
    @arrow_udf("array<smallint>")
    def rotate(embeddings: pa.Array) -> pa.Array:
        return subspaces.rotate(embeddings)

    @arrow_udf("array<struct<block:bigint,cell:bigint>>")
    def assign_cells(points: pa.Array, n_axes: pa.Array) -> pa.Array:
        return subspaces.cells(points, n_axes)

    label_stats = nodes.groupBy("label").agg(
        count("*").alias("vectors"), F.min("node").alias("label_no")
    )
    n_axes = least(
        greatest(ceil(log2(col("vectors") / cell_rows)), lit(1)), lit(BLOCK_WIDTH)
    )
    with_stats = skew_join(nodes, label_stats, ["label"], "vectors")
    # Materialize, because recomputing on another machine might round a rotated coordinate differently.
    points = materialize(
        with_stats.select(
            "label_no",
            "node",
            "copies",
            "embedding",
            n_axes.alias("axes"),
            rotate("embedding").alias("point"),
        )
    )

    bucket_cols = ("label_no", "block", "cell")
    bucketed, _ = count_slices(
        points.select("*", inline(assign_cells("point", "axes"))),
        bucket_cols,
        slice_rows,
    )
    tiles = repartition_by_key(
        assign_tiles(bucketed, "node"), *bucket_cols, "low", "high"
    ).groupBy(*bucket_cols, "low", "high")
    return tiles.applyInArrow(
        lambda tile: subspaces.join_tile(tile), "node long, other long, links long"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings at a cosine similarity of 0.93 or more, and mark one per group to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
