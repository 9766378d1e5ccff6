"""Partition rows into size-balanced shards with a k-d tree over their metadata, using only Spark expressions.

Each node is split at the byte-weighted median of its widest dimension, until it holds one shard's worth of bytes.
Rows with similar metadata are co-located, so readers that filter on that metadata can skip most shards.

Each dimension is first converted to row ranks. This makes widths comparable across strings, timestamps and
numbers, and lets a heavily skewed value be split like any other range. The tree is built from these ranks
alone; only a few statistics per node are collected to the driver.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count,
    crc32,
    from_json,
    greatest,
    inline,
    length,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plugatlas.llm.corpus import read_table, text_or_empty, row_struct
from plugatlas.llm.weighted_cuts import find_weighted_splits
from plugatlas.operators.ordering import with_global_row_number
from plugatlas.storage.scratch import materialize_with_metrics

# The split points are serialized with every task, so larger trees are rejected.
MAX_SHARDS = 1 << 18

DOCUMENT_DIMENSIONS = ("source", "lang", "size")

# Storage overhead per document in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    tie_breakers: Sequence[str],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Return each input row as struct ``row``, with its ``shard`` and its ``slot`` in that shard, both zero-based.

    ``rows`` should contain only metadata, with each row's byte count in ``size``. The shard count is derived from
    ``target_bytes`` unless ``shards`` is set. Each shard is within one row's size of the mean, and a shard next to
    a row larger than that mean may be empty. Slots are ordered by ``tie_breakers``, which also break ties within
    each dimension.

    Nulls sort first in each dimension. A size that is null or less than one is treated as one. Duplicate rows each
    get their own slot. Empty input yields an empty result.
    """
    weight = greatest(col("size").cast("long"), lit(1))
    root = lit(0).cast("long")
    weighted = rows.select(row_struct(), weight.alias("weight"), root.alias("node"))
    points, metrics = materialize_with_metrics(weighted, total=F.sum("weight"))
    total_bytes = metrics["total"] or 1
    shards = math.ceil(total_bytes / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"The number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
        )

    dimension_cols = [col("row")[name] for name in dimensions]
    tie_breaker_cols = [col("row")[name] for name in tie_breakers]
    for axis, column in enumerate(dimension_cols):
        points = with_global_row_number(
            points, [column, *tie_breaker_cols], f"rank_{axis}"
        )

    tree = _PartitionTree(len(dimension_cols), shards)
    while tree.nodes < shards:
        tree.add_level(
            _find_splits(
                points.withColumn("node", tree.node()),
                dimension_cols,
                tree,
                total_bytes,
            )
        )
    return _assign_slots(
        points.select("row", tree.shard().alias("shard")), tie_breaker_cols, shards
    )


class _PartitionTree:
    """The k-d tree splits so far. Shards are divided evenly among the deepest level's nodes, numbered from 0."""

    def __init__(self, axes: int, shards: int):
        self.axes = axes
        self.shards = shards
        self.depth = 0
        # In heap order: the root is at 1, and the children of n are at 2n and 2n + 1.
        self._cuts: list[dict | None] = [None]

    @property
    def nodes(self) -> int:
        return 1 << self.depth

    def add_level(self, splits: dict[int, dict]) -> None:
        self._cuts += map(splits.get, range(self.nodes))
        self.depth += 1

    def middle_shard(self, node: int) -> int | None:
        """Return the first shard of a node's right half, or None if the node is a leaf."""
        first, middle, end = (
            (2 * node + offset) * self.shards // (2 * self.nodes) for offset in range(3)
        )
        return middle if first < middle < end else None

    def rank(self, axis: Column) -> Column:
        return array(*(f"rank_{index}" for index in range(self.axes)))[axis]

    def node(self) -> Column:
        """Return a row's node at the deepest level. Rows descend left from a leaf, preserving its first shard."""

        def descend(heap_index: Column, _: Column) -> Column:
            split = _array_literal(self._cuts, "struct<axis:int,cut:bigint>")[
                heap_index
            ]
            return 2 * heap_index + when(
                self.rank(split["axis"]) >= split["cut"], 1
            ).otherwise(0)

        return (
            aggregate(array_repeat("rank_0", self.depth), lit(1), descend) - self.nodes
        )

    def shard(self) -> Column:
        return shiftright(self.node().cast("long") * self.shards, self.depth).cast(
            "int"
        )


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _find_splits(
    points: DataFrame,
    dimension_cols: list[Column],
    tree: _PartitionTree,
    total_bytes: int,
) -> dict[int, dict]:
    """Return the split ``axis`` and ``cut`` rank for each non-leaf node at the deepest level.

    Each split targets a global byte offset rather than a share of its node, so errors do not accumulate across levels.
    """
    extent_cols = []
    for axis, column in enumerate(dimension_cols):
        span = F.max(f"rank_{axis}") - F.min(f"rank_{axis}")
        varies = F.min(xxhash64(column)) != F.max(xxhash64(column))
        extent_cols.append(struct(varies.alias("varies"), span.alias("span")))
    node_stats = points.groupBy("node").agg(
        F.sum("weight"), count("*"), array(*extent_cols)
    )

    targets, preceding_bytes = [None] * tree.nodes, 0
    for node, node_bytes, row_count, extents in sorted(node_stats.collect()):
        if (middle := tree.middle_shard(node)) is not None:
            axis = extents.index(max(extents))
            step = max(extents[axis].span // math.isqrt(row_count), 1)
            targets[node] = {
                "axis": axis,
                "goal": middle * total_bytes / tree.shards - preceding_bytes,
                "step": step,
            }
        preceding_bytes += node_bytes

    # Pass the target through a generator so that downstream filters do not repeat the tree traversal.
    target = _array_literal(targets, "struct<axis:int,goal:double,step:bigint>")[
        col("node")
    ].withField("group", col("node"))
    with_targets = points.select("*", inline(array(target))).filter(
        col("axis").isNotNull()
    )
    split_input = with_targets.select(
        "group", "goal", "step", "weight", tree.rank(col("axis")).alias("position")
    )
    return {
        node: {"axis": targets[node]["axis"], "cut": cut}
        for node, _, cut in find_weighted_splits(split_input).collect()
    }


def _assign_slots(sharded: DataFrame, order_by: list[Column], shards: int) -> DataFrame:
    """Assign slots with one global range sort, so that no task has to sort an entire shard."""
    numbered = with_global_row_number(sharded, ["shard", *order_by], "row_no")
    shard_offsets = dict(numbered.groupBy("shard").agg(F.min("row_no")).collect())
    offset = _array_literal(
        [shard_offsets.get(shard) for shard in range(shards)], "bigint"
    )[col("shard")]
    return numbered.select("row", "shard", (col("row_no") - offset).alias("slot"))


def shard_documents(documents: DataFrame, **options) -> DataFrame:
    """Shard documents by source, language and size. Return their metadata with ``size``, ``shard`` and ``slot``.

    Null text counts as zero bytes. Documents with identical text and metadata are adjacent, and are separated only
    when a split falls between them. See ``assign_shards`` for the options.
    """
    metadata = documents.select(*_metadata_columns())
    assignments = assign_shards(
        metadata, DOCUMENT_DIMENSIONS, ["text_crc32", "doc_id"], **options
    )
    return assignments.select("row.*", "shard", "slot")


def write_shards(documents: DataFrame, path: str, **options) -> None:
    """Write the rows of ``shard_documents`` with their texts to a new ``path``, as Parquet partitioned by shard.

    Each shard is written by a separate task, in slot order.
    """
    assignments = shard_documents(documents, **options)
    join_key = struct(*assignments.drop("shard", "slot").columns).alias("key")
    texts = documents.select(
        struct(*_metadata_columns()).alias("key"), "text"
    ).dropDuplicates(["key"])
    shards = assignments.agg(zeroifnull(F.max("shard")) + 1).first()[0]
    with_text = (
        assignments.withColumn("key", join_key)
        .join(texts, "key")
        .drop("key")
        .repartitionById(shards, "shard")
    )
    with_text.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _metadata_columns() -> list[Column]:
    content = text_or_empty().cast("binary")
    size = length(content).cast("long") + RECORD_OVERHEAD_BYTES
    return [
        *map(col, ("doc_id", "source", "lang")),
        size.alias("size"),
        crc32(content).alias("text_crc32"),
    ]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 40 size-balanced shards. Changing the shard count requires a full reshard."""
    assignments = shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
