"""Exact Jaccard similarity self-join using covering LSH (Pagh, SODA 2016).

The Hamming distance between two sets is the size of their symmetric difference, which the threshold bounds. A mask
selects about half of all tokens: those whose hash shares an odd number of set bits with it. For any d tokens, some
nonzero mask of d + 1 bits selects none of them. Two sets within distance d therefore match under some mask and share
a join key, while each additional differing token halves the collision probability.

To reduce the number of masks, tokens can first be partitioned into parts, one of which holds at most its share of
the distance. Small blocks thus get a few coarse keys, and large blocks get many selective ones.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from plugatlas.operators.skew import skew_join
from plugatlas.sizing import broadcast_if_small, repartition_by_key
from plugatlas.storage.scratch import materialize, materialize_with_count

# Sets that share a join key are salted into slices of about this size, each joined independently.
SETS_PER_SLICE = 500

# A key costs about as much as a few hundred comparisons, so a block gets one mask per this many sets. The number
# of masks does not affect the result.
SETS_PER_MASK = 512
MIN_MASK_BITS, MAX_MASK_BITS = 2, 8


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs (``set_a``, ``set_b``) within each ``block`` whose ``similarity`` meets the threshold.

    ``sets`` must have a unique ``set_id``, a blocking key ``block`` and a non-empty array of distinct ``tokens``.
    """
    # Each differing signature bit implies a token in only one set, giving a lower bound on the Hamming distance.
    signature_distance = bit_count(
        col("small.signature").bitwiseXOR(col("large.signature"))
    )
    candidates = (
        generate_candidate_pairs(sets, threshold)
        .filter(
            signature_distance
            <= _max_hamming_distance(col("small.size"), col("large.size"), threshold)
        )
        .select(col("small.set_id").alias("set_a"), col("large.set_id").alias("set_b"))
        .distinct()
    )
    tokens = sets.select("set_id", "tokens")
    intersection_size = F.size(array_intersect("tokens_a", "tokens_b")).cast("long")
    union_size = F.size("tokens_a") + F.size("tokens_b") - intersection_size
    return (
        candidates.join(tokens.toDF("set_a", "tokens_a"), "set_a")
        .join(tokens.toDF("set_b", "tokens_b"), "set_b")
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))
    )


def generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of a ``small`` and a ``large`` set, with one row per shared join key."""
    keyed_sets = materialize(_keys(sets, threshold))
    large, small = _salt_join_keys(keyed_sets.filter("meets_smaller"), keyed_sets)
    is_ordered = struct("small.size", "small.set_id") < struct(
        "large.size", "large.set_id"
    )
    return (
        small.alias("small")
        .join(large.alias("large"), ["key", "slice"])
        .filter(is_ordered)
    )


def _keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and LSH join key.

    The larger set of a pair determines how many times the tokens are halved into parts. Each set therefore gets
    keys for matching smaller sets (flagged ``meets_smaller``), plus keys for every partitioning a larger set may use.
    """
    size = col("size")
    split_depth = col("halvings")
    mask = col("mask")
    max_match_size = _floor_fraction(size, 1 / threshold)
    max_distance_to_smaller, max_distance_to_larger = (
        _max_hamming_distance(size, other_size, threshold)
        for other_size in (size, max_match_size)
    )
    num_parts = F.pow(2, split_depth).cast("long")

    def get_split_depth(set_size: Column) -> Column:
        return ceil(
            log2(
                ceil(
                    (_max_hamming_distance(set_size, set_size, threshold) + 1)
                    / col("mask_bits")
                )
            )
        )

    def get_max_mask(distance: Column) -> Column:
        return (
            F.pow(2, least(floor(distance / num_parts) + 1, "mask_bits")).cast("long")
            - 1
        )

    def xor_if_odd_parity(acc: Column, token_hash: Column) -> Column:
        return acc.bitwiseXOR(token_hash * (bit_count(token_hash.bitwiseAND(mask)) % 2))

    part_hashes = F.filter(
        "hashes",
        lambda token_hash: shiftrightunsigned(token_hash, 32) % num_parts
        == col("part"),
    )
    masked = (
        _hash_sets(sets)
        .withColumn(
            "halvings",
            explode(sequence(get_split_depth(size), get_split_depth(max_match_size))),
        )
        .withColumn(
            "own_masks",
            when(
                split_depth == get_split_depth(size),
                get_max_mask(max_distance_to_smaller),
            ).otherwise(0),
        )
        .withColumn("part", explode(sequence(lit(0), num_parts - 1)))
        .withColumn("hashes", part_hashes)
        .withColumn(
            "mask", explode(sequence(lit(1), get_max_mask(max_distance_to_larger)))
        )
    )
    join_key = xxhash64(
        "block",
        split_depth,
        "part",
        mask,
        aggregate("hashes", lit(0).cast("long"), xor_if_odd_parity),
    )
    can_match_smaller = mask <= col("own_masks")
    return masked.select(
        "set_id",
        "size",
        "signature",
        join_key.alias("key"),
        can_match_smaller.alias("meets_smaller"),
    )


def _hash_sets(sets: DataFrame) -> DataFrame:
    """Compute each set's token ``hashes`` and bitmap ``signature`` (one bit per token), skipping single-set blocks."""
    block_sizes = (
        sets.groupBy("block")
        .agg(F.count("*").alias("block_sets"))
        .filter("block_sets > 1")
    )
    sets_with_block_size = skew_join(
        sets.select("set_id", "block", "tokens"), block_sizes, ["block"], "block_sets"
    )
    mask_bits = floor(log2(col("block_sets") / SETS_PER_MASK))

    def set_bit(signature: Column, token: Column) -> Column:
        return signature.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(token))
        )

    return repartition_by_key(sets_with_block_size, "set_id").select(
        "set_id",
        "block",
        F.size("tokens").alias("size"),
        transform("tokens", lambda token: xxhash64(token)).alias("hashes"),
        aggregate("tokens", lit(0).cast("long"), set_bit).alias("signature"),
        least(greatest(mask_bits, lit(MIN_MASK_BITS)), lit(MAX_MASK_BITS)).alias(
            "mask_bits"
        ),
    )


def _salt_join_keys(index: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each indexed set one salt value (``slice``) and replicate each probe to every salt value of its key."""
    salt_counts = index.groupBy("key").agg(
        ceil(F.count("*") / SETS_PER_SLICE).alias("slices")
    )
    hot_keys = broadcast_if_small(
        *materialize_with_count(salt_counts.filter("slices > 1"))
    )
    num_salts = coalesce("slices", lit(1))
    index = index.join(hot_keys, "key", "left").withColumn(
        "slice", pmod(xxhash64("set_id"), num_salts)
    )
    probes = probes.join(hot_keys, "key", "left").withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    return repartition_by_key(index, "key", "slice"), repartition_by_key(
        probes, "key", "slice"
    )


def _max_hamming_distance(
    size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return _floor_fraction(size_a + size_b, (1 - threshold) / (1 + threshold))


def _floor_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``floor(count * fraction)`` without the rounding error of multiplying by a float."""
    return floor(count.cast("long") * fraction.numerator / fraction.denominator)
