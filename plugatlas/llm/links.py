"""Helpers shared by the two near-duplicate joins: bounded-size tiles, and a union-find to summarize a tile's links."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.scratch import materialize_with_metrics


def count_slices(
    df: DataFrame, bucket_cols: Sequence[str], slice_rows: int
) -> tuple[DataFrame, int]:
    """Add a ``slices`` column with each bucket's slice count at ``slice_rows`` rows each; also return its maximum."""
    slice_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    oversized, metrics = materialize_with_metrics(
        slice_counts.filter("slices > 1"), buckets=count("*"), most=F.max("slices")
    )
    with_counts = df.join(
        broadcast_if_small(oversized, metrics["buckets"]), list(bucket_cols), "left"
    )
    return with_counts.fillna({"slices": 1}), metrics["most"] or 1


def assign_tiles(df: DataFrame, id_col: str) -> DataFrame:
    """Partition each bucket's self-join into tiles, so that a task joins at most two slices at a time.

    Takes the output of ``count_slices`` and assigns each row a ``slice`` by hashing ``id_col``. The row is then
    replicated to every tile (``low``, ``high``) that pairs its slice with itself or with another slice.
    """
    sliced = df.withColumn("slice", pmod(xxhash64(id_col), "slices"))
    replicated = sliced.withColumn(
        "partner", explode(sequence(lit(0), col("slices") - 1))
    )
    tile_cols = {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
    return replicated.withColumns(tile_cols).drop("slices", "partner")


class UnionFind:
    """Disjoint sets over ``range(size)``. Reduces any number of links to one per node, pointing to its root."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents
