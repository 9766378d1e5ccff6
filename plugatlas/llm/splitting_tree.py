"""Allocate exact quotas to shards with a tree of multivariate hypergeometric draws, using Spark expressions.

Each node samples blocks without replacement for the first half of its shards and assigns the remainder to the
second half. The leaves have the same distribution as a global shuffle of all blocks followed by sharding, but
each node stores only a count per source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    zip_with,
)

from plugatlas.llm.corpus import HASH_RANGE, uniform_hash
from plugatlas.sizing import repartition_by_key

# An allocation is a contiguous range of ``blocks`` draws from one source, starting at draw index ``first``.
_ALLOCATION_SCHEMA = "array<struct<source_no:int,first:bigint,blocks:bigint>>"

# Number of tree levels between repartitions, which rebalance the subtrees across tasks.
_LEVELS_PER_STAGE = 8


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``quota`` of blocks across the shards.

    Returns one row per (``shard``, ``source_no``) with a non-empty allocation of ``blocks`` draws starting at
    ``first``. A source's ranges cover its quota with no gaps or overlaps, and shard totals differ by at most one
    block. The root holds one entry per source, so the caller must bound the number of sources.
    """
    allocation = struct(
        "source_no", lit(0).alias("first"), col("quota").alias("blocks")
    )
    root = quotas.filter("quota > 0").agg(
        array_sort(collect_list(allocation)).cast(_ALLOCATION_SCHEMA).alias("shares")
    )
    nodes = root.select(
        lit(0).alias("shard"), lit(num_shards).alias("shards"), "shares"
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_by_key(nodes, "shard")
    return nodes.select("shard", inline("shares"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses the Gumbel-max trick in a single pass over the outcomes, updating the log-probability from the ratio of
    consecutive terms. By Hoeffding's bound, the truncated tails have probability below 1e-21, which is negligible
    at double precision.
    """
    failures = population - successes
    mean = try_divide(draws, population) * successes
    max_deviation = 5 * sqrt(least(successes, draws))
    lower_bound = greatest(lit(0), draws - failures, floor(mean - max_deviation))
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_prob: Column, score: Column, outcome: Column) -> Column:
        best = struct(score.alias("score"), outcome.alias("outcome"))
        return struct(log_prob.alias("log_chance"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = greatest(uniform_hash(0, key, outcome), lit(1)) / HASH_RANGE
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        current = make_state(
            acc["log_chance"] + log(ratio),
            acc["log_chance"] - log(-log(uniform)),
            outcome,
        )
        return current.withField("best", greatest(acc["best"], current["best"]))

    initial_state = make_state(lit(0.0), lit(float("-inf")), lower_bound)
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Replace each node with its two children. A single-shard node has an empty left child, which is dropped."""
    shard = col("shard")
    num_shards = col("shards")
    allocations = col("shares")
    left_shards = shiftright(num_shards, 1)

    def make_state(population: Column, draws: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, allocation: Column) -> Column:
        # Defer subtracting the previous sample until this step so that each sample is evaluated only once.
        draws = acc["draws"] - coalesce(try_element_at(acc["drawn"], lit(-1)), lit(0))
        key = uniform_hash(seed, shard, num_shards, allocation["source_no"])
        drawn = sample_hypergeometric(
            acc["population"], allocation["blocks"], draws, key
        )
        return make_state(
            acc["population"] - allocation["blocks"],
            draws,
            concat(acc["drawn"], array(drawn)),
        )

    def make_node(
        first_shard: Column, shard_count: Column, node_allocations: Column
    ) -> Column:
        non_empty = F.filter(
            node_allocations, lambda allocation: allocation["blocks"] > 0
        )
        return struct(
            first_shard.alias("shard"),
            shard_count.alias("shards"),
            non_empty.alias("shares"),
        )

    def subtract_drawn(allocation: Column, drawn: Column) -> Column:
        return allocation.withField("first", allocation["first"] + drawn).withField(
            "blocks", allocation["blocks"] - drawn
        )

    total_blocks = aggregate(
        allocations["blocks"], lit(0).cast("long"), lambda acc, blocks: acc + blocks
    )
    initial_state = make_state(
        total_blocks,
        floor(total_blocks * left_shards / num_shards),
        array().cast("array<bigint>"),
    )
    sampled = nodes.withColumn(
        "drawn", aggregate(allocations, initial_state, sample_source)["drawn"]
    )
    left = make_node(
        shard,
        left_shards,
        zip_with(
            allocations,
            "drawn",
            lambda allocation, n: allocation.withField("blocks", n),
        ),
    )
    right = make_node(
        shard + left_shards,
        num_shards - left_shards,
        zip_with(allocations, "drawn", subtract_drawn),
    )
    return sampled.select(inline(array(left, right))).filter("shards > 0")
