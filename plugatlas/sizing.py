"""Size-based helpers for join strategies and partitioning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

MAX_BROADCAST_BYTES = 64 << 20

# Maximum input size per micro-batch when a stream processes a backlog.
STREAM_BATCH_BYTES = 32 << 30

# Hash table overhead per row and fixed slot size per value.
_ROW_BYTES, _SLOT_BYTES = 32, 8


def is_broadcastable(rows: DataFrame, row_count: int) -> bool:
    """Return whether a DataFrame with at most ``row_count`` rows is small enough to broadcast.

    Fixed-width sizes come from the schema. Variable-length columns, such as strings and arrays, are scanned
    unless the row count alone already puts the estimate over the limit.
    """
    remaining_bytes = MAX_BROADCAST_BYTES - row_count * (
        _ROW_BYTES + _fixed_bytes(rows.schema)
    )
    variable_bytes = _variable_bytes(struct("*"), rows.schema)
    return remaining_bytes >= 0 and (
        variable_bytes is None
        or (rows.agg(F.sum(variable_bytes)).first()[0] or 0) <= remaining_bytes
    )


def broadcast_if_small(
    rows: DataFrame, row_count: int, fallback_hint: str = "merge"
) -> DataFrame:
    """Apply a broadcast hint if the DataFrame is small enough, or the fallback shuffle join hint otherwise."""
    return (
        broadcast(rows)
        if is_broadcastable(rows, row_count)
        else rows.hint(fallback_hint)
    )


def _fixed_bytes(data_type: DataType) -> int:
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return _SLOT_BYTES + sum(_fixed_bytes(field.dataType) for field in fields)


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Return an expression for a value's size beyond ``_fixed_bytes``, or None for fixed-width types."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_bytes(value[field.name], field.dataType) for field in data_type
        ]
        field_sizes = [size for size in field_sizes if size is not None]
        return sum(field_sizes[1:], field_sizes[0]) if field_sizes else None
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):

        def add_element_bytes(acc: Column, element: Column) -> Column:
            variable_bytes = _variable_bytes(element, data_type.elementType)
            return (
                acc
                + _fixed_bytes(data_type.elementType)
                + (0 if variable_bytes is None else variable_bytes)
            )

        return zeroifnull(aggregate(value, lit(0).cast("bigint"), add_element_bytes))
    return (
        coalesce(octet_length(value), lit(0))
        if isinstance(data_type, (StringType, BinaryType))
        else None
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint to use every core before expensive per-row work.

    Input that already has at least one partition per core is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key before a fan-out, with an explicit partition count to prevent AQE coalescing.

    Exploding the rows and then grouping by the same key needs no additional shuffle.
    """
    return rows.repartition(_target_partition_count(rows.sparkSession), *keys)


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition round-robin before a fan-out, since AQE cannot predict the growth in row count."""
    return rows.repartition(_target_partition_count(rows.sparkSession))


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, at no cost for input that comes from a shuffle.

    Spark otherwise fuses a long chain of joins and generators into one method. The JVM does not JIT-compile
    methods larger than 8000 bytes, so they run about ten times slower.
    """
    return rows.coalesce(_target_partition_count(rows.sparkSession))


def _target_partition_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
