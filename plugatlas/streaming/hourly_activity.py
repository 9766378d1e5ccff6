"""Hourly activity metrics for the edit stream, by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.functions.times import MICROS_PER_HOUR, period_start
from plugatlas.jobs import job
from plugatlas.sources.datasets import UPDATES
from plugatlas.streaming.base import StreamJob
from plugatlas.streaming.repeats import deduplicate_stream


class HourlyActivity(StreamJob):
    """Maintains exact counts per hour.

    Streaming aggregations do not support distinct counts, and collecting a set of sites per hour would
    concentrate them in one task. Instead, the stream is deduplicated separately by update ID and by
    (hour, site), and the aggregation counts rows in the union of the two.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        hour_start = period_start(col("modified_at"), MICROS_PER_HOUR).alias(
            "hour_start"
        )
        is_late = (
            unix_micros("received_at") - unix_micros("modified_at") > MICROS_PER_HOUR
        )
        edits = deduplicate_stream(
            stream_df.select(
                hour_start, "update_id", "is_deleted", is_late.alias("is_late")
            ),
            "update_id",
        )
        sites = deduplicate_stream(
            stream_df.select(hour_start, "id"), "hour_start", "id"
        )
        hourly_counts = (
            edits.unionByName(sites, allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                count("update_id").alias("updates"),
                count_if("is_deleted").alias("deletions"),
                count("id").alias("sites"),
                count_if("is_late").alias("late_updates"),
            )
        )
        return hourly_counts.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("hours").merge(batch_df, ["hour_start"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.table("hours").read()


@job
def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, deletions, distinct sites and late arrivals in the edit stream per hour."""
    return HourlyActivity(spark).catch_up(UPDATES.stream(spark, data_dir))
