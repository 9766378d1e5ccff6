"""Append each landing file to a bronze history table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType
from pyspark.sql.streaming import DataStreamWriter

from plugatlas import schemas
from plugatlas.functions.equipment import site_evse_count
from plugatlas.functions.json_values import decode_object
from plugatlas.functions.times import parse_registry_timestamp
from plugatlas.jobs import job
from plugatlas.sources.datasets import LANDING_FILES
from plugatlas.sources.landing import parse_files, quarantined_files, snapshot_folder
from plugatlas.streaming.base import StreamJob

_SINK_SCHEMA = (
    StructType()
    .add("file_path", StringType())
    .add("record_no", IntegerType())
    .add("record", schemas.SITE_RECORD)
    .add("verdict", StringType())
    .add("file_text", StringType())
    .add("quarantined", BooleanType())
)


class BronzeHistory(StreamJob):
    """Writes records and quarantined files as two partitions of one sink, so both are committed atomically."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        bronze_df = (
            parse_files(stream_df)
            .select("*", posexplode_outer("records").alias("place", "text"))
            .filter(col("text").isNotNull() | col("quarantined"))
            .withColumns(
                {
                    "record_no": col("place") + 1,
                    "record": decode_object(col("text"), schemas.SITE_JSON),
                }
            )
            .select(*_SINK_SCHEMA.names)
        )
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy("quarantined")
            .option("path", f"{self.folder}/files")
        )

    def result(self) -> DataFrame:
        """Return the full nested records, each with its source file, position in that file and snapshot."""
        valid_df = self._stored().filter(~col("quarantined"))
        lineage_columns = (
            col("file_path").alias("storage_path"),
            "record_no",
            snapshot_folder().alias("folder"),
        )
        return valid_df.select(
            *lineage_columns,
            "record.*",
            parse_registry_timestamp(col("record.datecreated")).alias(
                "created_timestamp"
            ),
        )

    def quarantine(self) -> DataFrame:
        """Return the JSON files that could not be loaded."""
        return quarantined_files(self._stored())

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(_SINK_SCHEMA).parquet(f"{self.folder}/files")


def select_lineage_and_ids(history_df: DataFrame) -> DataFrame:
    """Select each record's lineage columns, identifiers, creation time and connection count."""
    output_columns = (
        "storage_path",
        "record_no",
        "folder",
        "id",
        "uuid",
        "created_timestamp",
    )
    return history_df.select(
        *output_columns, site_evse_count().alias("connection_count")
    )


@job
def stream_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into a bronze history table and return the stored records' main fields."""
    return select_lineage_and_ids(
        BronzeHistory(spark).catch_up(LANDING_FILES.stream(spark, data_dir))
    )
