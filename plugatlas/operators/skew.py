"""Skew-aware join of rows to their per-group aggregates.

Adaptive Query Execution (AQE) cannot handle this case: it does not split skewed partitions when the other
side of the join is an aggregate on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from plugatlas.sizing import broadcast_if_small, is_broadcastable
from plugatlas.storage.scratch import materialize_with_metrics

ROWS_PER_SLICE = 500_000


def skew_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``groups``, which has one row per key and its row count in column ``size``.

    ``groups`` is broadcast if it is small enough. Otherwise skewed keys are salted with a row hash, and the
    matching ``groups`` row is replicated for each salt value.
    """
    keys = list(keys)
    num_salts = ceil(col(size) / ROWS_PER_SLICE)
    groups, metrics = materialize_with_metrics(
        groups, groups=count("*"), large=count_if(num_salts > 1)
    )
    if is_broadcastable(groups, metrics["groups"]):
        return rows.join(broadcast(groups), keys, how)
    skewed = broadcast_if_small(
        groups.filter(num_salts > 1).select(*keys, num_salts.alias("_slices")),
        metrics["large"],
    )
    salt = zeroifnull(pmod(xxhash64(*rows.columns), "_slices"))
    salted = rows.join(skewed, keys, "left").withColumn("_slice", salt)
    replicated = groups.withColumn("_slice", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice", "_slices")
