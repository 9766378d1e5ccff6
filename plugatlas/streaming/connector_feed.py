"""Flatten the edit feed into one row per connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from plugatlas.jobs import job
from plugatlas.operators.polygons import ZoneIndex
from plugatlas.operators.records import (
    connection_list,
    explode_connections,
    explode_connectors,
    site_columns,
)
from plugatlas.sources.datasets import UPDATES, ZONES
from plugatlas.streaming.base import StreamJob
from plugatlas.streaming.repeats import deduplicate_stream


class ConnectorFeed(StreamJob):
    """Appends one row per connector for each edit. The only state is the set of edit IDs used for deduplication."""

    def __init__(
        self, spark: SparkSession, zones: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self._zones = zones

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        power_columns = ("power_type", "phase", "power_kw")
        connections = connection_list(["connection_id", "connectors", *power_columns])
        columns = site_columns(
            "update_id",
            "site_id",
            "modified_at",
            "latitude",
            "longitude",
            connection_list=connections,
        )
        edits_df = deduplicate_stream(
            stream_df.filter(~col("is_deleted")).select(*columns), "update_id"
        )
        with_timezone_df = ZoneIndex(self._zones).locate(
            edits_df, col("latitude"), col("longitude")
        )
        connectors_df = explode_connectors(
            explode_connections(with_timezone_df)
        ).select(
            "update_id",
            "connection_no",
            "unit_no",
            "site_id",
            "modified_at",
            "connection_id",
            "timezone",
            *power_columns,
        )
        return connectors_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/connectors"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/connectors")


@job
def stream_updates_to_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the edit feed and store it as connector rows enriched with time zones."""
    return ConnectorFeed(spark, ZONES.read(spark, data_dir)).catch_up(
        UPDATES.stream(spark, data_dir)
    )
