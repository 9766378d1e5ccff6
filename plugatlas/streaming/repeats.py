"""Streaming deduplication that handles arbitrarily late duplicates and hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Return the first row for each key. Keys stay in the state store for the lifetime of the stream.

    Streaming ``dropDuplicates`` has no partial aggregation and would shuffle all rows of a hot key to one task.
    Rows are therefore deduplicated per input partition first, at the cost of storing every key in both stages.
    """
    partition_deduplicated = stream_df.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([*keys, "_origin"])
    return partition_deduplicated.drop("_origin").dropDuplicates(list(keys))
