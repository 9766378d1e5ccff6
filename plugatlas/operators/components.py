"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its neighbors. This
shrinks any graph by a constant factor in expectation, so even a long chain needs only O(log n) iterations, each
processing less data than the last. High-degree nodes are handled with partial aggregation, without ever
collecting an adjacency list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from plugatlas.operators.skew import skew_join
from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.scratch import materialize, materialize_with_count


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the smallest ``label`` in its component. Edges have ``node`` and ``other`` columns."""
    merge_maps = []
    edges, edge_count = _materialize_edges(input_edges, col("node"), col("other"))
    while edge_count:
        merge_map = broadcast_if_small(
            _choose_merge_targets(edges, seed=len(merge_maps)), 2 * edge_count
        )
        merge_maps.append(merge_map)
        relabeled = edges.join(merge_map, "node").join(
            merge_map.toDF("other", "other_target"), "other"
        )
        edges, edge_count = _materialize_edges(
            relabeled, col("target"), col("other_target")
        )

    # Resolve the merges in reverse order so that each join is no larger than the graph at that iteration.
    roots = nodes.select("node", col("node").alias("root")).limit(0)
    for merge_map in reversed(merge_maps):
        resolved = merge_map.join(roots.toDF("target", "root"), "target", "left")
        roots = resolved.select("node", coalesce("root", "target").alias("root"))
    nodes_with_root = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("label").alias("label"), count("*").alias("nodes")
    )
    return skew_join(
        nodes_with_root.drop("label"), components, ["root"], "nodes"
    ).select("node", "label")


def _materialize_edges(
    edges: DataFrame, src: Column, dst: Column
) -> tuple[DataFrame, int]:
    endpoints = (least(src, dst).alias("node"), greatest(src, dst).alias("other"))
    return materialize_with_count(
        edges.filter(src != dst).select(*endpoints).distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str | Column) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_endpoint = when(
        hash_node("node") < hash_node("other"), col("node")
    ).otherwise(col("other"))
    candidates = edges.select(
        min_hash_endpoint.alias("target"), explode(array("node", "other")).alias("node")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )
