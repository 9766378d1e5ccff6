"""Helpers for summarizing and fingerprinting DataFrames."""

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, xxhash64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def summarize_each(
    dfs: Mapping[str, DataFrame],
    label_col: str,
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per DataFrame, with its name and the aggregates from ``build_aggregates(name)``."""
    return union_all(
        df.agg(
            lit(name).alias(label_col),
            *(expr.alias(alias) for alias, expr in build_aggregates(name).items()),
        )
        for name, df in dfs.items()
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Return an order-independent checksum of the DataFrames' rows."""
    hashes = union_all(df.select(xxhash64(*df.columns).alias("hash")) for df in dfs)
    row_count, hash_sum = hashes.agg(
        count("*"), F.sum(col("hash").cast("decimal(20,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals without starting a Python worker."""
    row_array = array(*(struct(*map(lit, row)) for row in rows)).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(row_array))
