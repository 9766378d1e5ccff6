"""Distributed row numbering and lag that avoid sending a whole table or a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from plugatlas.storage.scratch import materialize

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1. The result keeps the sort order.

    Each range partition numbers its own rows, and only the partition counts are collected to compute offsets.
    Ties are broken by source partition id, so that a large run of equal rows can span several partitions.
    """
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed_rows = materialize(
        sorted_rows.withColumn("_address", monotonically_increasing_id())
    )
    partition_id = shiftright("_address", _ROW_OFFSET_BITS)
    partition_sizes = dict(indexed_rows.groupBy(partition_id).count().collect())
    partition_starts = [1]
    for partition_index in range(max(partition_sizes, default=0)):
        partition_starts.append(
            partition_starts[-1] + partition_sizes.get(partition_index, 0)
        )
    partition_start = from_json(lit(str(partition_starts)), "array<bigint>")[
        partition_id
    ]
    return indexed_rows.withColumn(
        output_col, partition_start + col("_address") % (1 << _ROW_OFFSET_BITS)
    ).drop("_address")


def with_previous_values(
    rows: DataFrame, key: str, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add ``values`` from the previous row with the same key, or null for each key's first row.

    Equivalent to ``lag``, but avoids a window, which would send all rows of a key to one task.
    """
    numbered = with_global_row_number(rows, [key, *order_by], "_row_no")
    lag_cols = (value.alias(name) for name, value in values.items())
    previous = numbered.select(key, (col("_row_no") + 1).alias("_row_no"), *lag_cols)
    return numbered.join(previous, [key, "_row_no"], "left").drop("_row_no")
