"""The latest known state of every edited site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.functions.equipment import site_connector_count
from plugatlas.jobs import job
from plugatlas.operators.edits import edit_state
from plugatlas.operators.records import site_columns
from plugatlas.sources.datasets import UPDATES
from plugatlas.streaming.base import StreamJob
from plugatlas.streaming.repeats import deduplicate_stream


class LatestSites(StreamJob):
    """Aggregates the stream by site and upserts the changed rows into a table after each micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        not_deleted = ~col("is_deleted")
        payload = site_columns(
            operatorid=when(not_deleted, col("operatorid")),
            state=when(not_deleted, col("addressinfo.stateorprovince")),
            connectors=when(not_deleted, site_connector_count()).otherwise(0),
        )
        edits = deduplicate_stream(
            stream_df.select(
                *site_columns("site_id", "update_id", edit=edit_state(*payload))
            ),
            "update_id",
        )
        sites = edits.groupBy("site_id").agg(
            count("*").alias("updates"), F.max("edit").alias("winner")
        )
        output_fields = (
            "update_id",
            "modified_at",
            "is_deleted",
            "operatorid",
            "state",
            "connectors",
        )
        latest_states = sites.select(
            "site_id", "updates", *(f"winner.{name}" for name in output_fields)
        )
        return latest_states.writeStream.outputMode("update").foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("sites").merge(batch_df, ["site_id"], batch=batch_id)

    def result(self) -> DataFrame:
        return self.table("sites").read()


@job
def stream_site_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each edited site's latest state from an out-of-order stream."""
    return LatestSites(spark).catch_up(UPDATES.stream(spark, data_dir))
