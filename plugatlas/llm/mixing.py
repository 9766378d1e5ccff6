"""Mix data sources according to target weights, using only Spark expressions.

A seeded hash of the document id gives each document a position within its source. Each source is read in that
order, in multiple passes if needed, until its target is met. The selected range is split into blocks with the
same expected size across all sources. The splitting tree determines how many blocks of each source go to each
shard, a permutation determines which ones, and each shard is shuffled independently.

Planning scans the texts once to count words. Sampling shuffles each text directly to its shard, with one extra
shuffle join if the block table is too large to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from plugatlas.llm.corpus import (
    HASH_RANGE,
    WORD_PATTERN,
    read_table,
    uniform_hash,
    text_or_empty,
    row_struct,
)
from plugatlas.llm.splitting_tree import split_quotas
from plugatlas.llm.weighted_cuts import find_weighted_splits
from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The source table is ranked in a single task and broadcast, so larger tables are rejected.
MAX_SOURCES = 100_000

# A prime larger than any quota, and so coprime to it: multiplying by it modulo the quota permutes the blocks.
_STRIDE = 2**31 - 1


@dataclass(frozen=True)
class Mixture:
    """A sampling plan: which documents to select, how many times, and for which shard."""

    # One row per input row: doc_id, source, and size in words.
    sizes: DataFrame
    # One row per source: source_key, source_no, source_size, target, passes (number of full passes),
    # cut (cutoff position of the final partial pass) and quota (number of blocks).
    sources: DataFrame
    # One row per block: source_no, block and shard.
    blocks: DataFrame
    shards: int
    seed: int

    def draw(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with its ``shard``, ``pass_no`` and the document as struct ``row``.

        Each shard is a separate partition in shuffled order, so the work per task does not grow with the corpus.
        """
        positioned = documents.select(
            row_struct(), _source_key(), _place(self.seed).alias("place")
        )
        copies = col("passes") + (col("place") < col("cut")).cast("int")
        sampled = positioned.join(broadcast(self.sources), "source_key").filter(
            copies > 0
        )
        repeated = sampled.withColumn("pass_no", explode(sequence(lit(0), copies - 1)))
        progress = (col("pass_no") + col("place") / HASH_RANGE) / (
            col("passes") + col("cut") / HASH_RANGE
        )
        with_block = repeated.withColumn(
            "block", least(floor(progress * col("quota")), col("quota") - 1)
        )
        sharded = with_block.join(self.blocks, ["source_no", "block"]).repartitionById(
            self.shards, "shard"
        )
        shuffled = sharded.sortWithinPartitions("shard", xxhash64("place", "pass_no"))
        return shuffled.select("shard", "pass_no", "row")

    def report(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and the number of words and copies sampled."""
        copy_counts = (
            self.draw(self.sizes.distinct())
            .groupBy("row")
            .agg(F.count("*").alias("copies"))
        )
        with_source = self.sizes.select("*", row_struct(), _source_key()).join(
            broadcast(self.sources), "source_key"
        )
        with_copies = with_source.join(copy_counts, "row", "left").fillna({"copies": 0})
        sampled_words = (col("size") * col("copies")).alias("taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    *,
    fraction: float = 1.0,
    max_passes: int = 3,
    shard_words: int = 1 << 25,
    min_shards: int = 64,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``fraction`` times the corpus word count, allocated by ``weights`` (``source``, ``weight``).

    No source is read more than ``max_passes`` times; any shortfall is redistributed to the other sources by
    weight. Documents are never split, so a source deviates from its target by at most half a document.

    Null text counts as zero words, and a null source is treated as a regular source. A source with no words or
    no positive weight contributes nothing. Rows in a source that share an id, including null, are sampled equally
    often. Empty input yields an empty mixture. The plan depends on the rows and the seed, not on partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(documents.select("doc_id", "source", word_count.alias("size")))
    totals = sizes.groupBy(_source_key()).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    targets, metrics = materialize_with_metrics(
        _allocate_budget(
            _materialize_sources(totals.join(source_weights, "source_key", "left")),
            fraction,
            max_passes,
        ),
        words=F.sum("target"),
    )

    total_words = max(metrics["words"] or 0, 1)
    shards = max(min_shards, math.ceil(total_words / shard_words))
    quota = ceil(col("target") / total_words * (shards * blocks_per_shard))
    with_cutoffs = targets.join(
        _find_last_pass_cutoffs(sizes, targets, seed), "source_no", "left"
    ).fillna({"cut": 0})
    columns = (
        "source_key",
        "source_no",
        "source_size",
        "target",
        "passes",
        "cut",
        quota.alias("quota"),
    )
    sources = materialize(with_cutoffs.select(*columns))
    blocks, block_count = materialize_with_count(
        _assign_blocks_to_shards(sources, shards, seed)
    )
    return Mixture(
        sizes, sources, broadcast_if_small(blocks, block_count), shards, seed
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the shuffled mixture with the input schema. A document sampled twice appears as two identical rows.

    See ``plan_mixture`` for the options and edge case handling.
    """
    return plan_mixture(documents, weights, **options).draw(documents).select("row.*")


def cyclic_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights cycling from 1 to ``period`` to the sources, in code-point order with null last."""
    sources = _materialize_sources(documents.select("source").distinct())
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", source_index % period + 1)


def _source_key() -> Column:
    return struct("source").alias("source_key")


def _place(seed: int) -> Column:
    return uniform_hash(seed, "doc_id")


def _materialize_sources(sources: DataFrame) -> DataFrame:
    materialized, count = materialize_with_count(sources)
    if count > MAX_SOURCES:
        raise ValueError(
            f"A mix takes up to {MAX_SOURCES} sources, not {count}: gather them into groups first"
        )
    return materialized


def _allocate_budget(sources: DataFrame, fraction: float, max_passes: int) -> DataFrame:
    """Allocate the word budget by water-filling: targets grow in proportion to weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are saturated gives a
    lower bound on the final level. The bound is exact for the correct assumption, so the level is the maximum.
    """
    cap = col("source_size") * max_passes
    weight = col("weight")
    global_window = Window.partitionBy()
    asc_window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    budget = F.sum("source_size").over(global_window) * fraction
    saturated_words = coalesce(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    desc_window = Window.orderBy((cap / weight).desc_nulls_first(), desc("source_key"))
    with_level = sources.withColumn(
        "level", (budget - saturated_words) / F.sum(weight).over(desc_window)
    )
    target = when(weight.isNull(), 0.0).otherwise(
        least(cap, weight * F.max("level").over(global_window))
    )
    numbered = with_level.withColumns(
        {"target": target, "source_no": row_number().over(Window.orderBy("source_key"))}
    )
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return numbered.withColumn("passes", passes.cast("int")).drop("level", "weight")


def _find_last_pass_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Find the position in each source where the final partial pass covers the remainder of its target."""
    with_targets = sizes.select(_source_key(), "doc_id", "size").join(
        broadcast(targets), "source_key"
    )
    split_input = with_targets.select(
        col("source_no").alias("group"),
        _place(seed).alias("position"),
        col("size").alias("weight"),
        (col("target") - col("passes") * col("source_size")).alias("goal"),
        floor(HASH_RANGE / sqrt("rows")).alias("step"),
    )
    return find_weighted_splits(split_input.filter("goal > 0")).select(
        col("group").alias("source_no"), "cut"
    )


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    quotas = sources.select("source_no", "quota")
    block_ranges = split_quotas(quotas, shards, seed).join(
        broadcast(quotas), "source_no"
    )
    draws = block_ranges.withColumn(
        "draw", explode(sequence("first", col("first") + col("blocks") - 1))
    )
    block = (col("draw") * _STRIDE + uniform_hash(seed, "source_no")) % col("quota")
    return draws.select("source_no", block.alias("block"), "shard")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with cyclic source weights 1, 2, 3, and report the words sampled from each document."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mixture(documents, cyclic_weights(documents)).report()
