"""Raw datasets, stored as Parquet files or directories named ``<dataset>.parquet`` in one data directory."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plugatlas import schemas
from plugatlas.sizing import STREAM_BATCH_BYTES

# The datasets do not record when the current snapshot was taken, so the time comes from the session config.
SNAPSHOT_TIME_SETTING = "spark.plugatlas.snapshotTime"
DEFAULT_SNAPSHOT_TIME = "2024-01-01T00:00:00Z"


def snapshot_time(spark: SparkSession) -> datetime:
    """Return the ingestion time for jobs that read the datasets. A value without a time zone represents UTC."""
    return datetime.fromisoformat(
        spark.conf.get(SNAPSHOT_TIME_SETTING, DEFAULT_SNAPSHOT_TIME)
    )


@dataclass(frozen=True)
class Dataset:
    """A dataset with an explicit schema, which avoids schema inference from Parquet footers on every read."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_path(spark, self.path(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an arbitrary Parquet path using this dataset's schema."""
        return spark.read.schema(self.schema).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = STREAM_BATCH_BYTES
    ) -> DataFrame:
        """Read the dataset as a file stream."""
        # The file stream source treats a plain path as a directory. A glob pattern also matches a single file.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema)
        return reader.options(
            maxBytesPerTrigger=batch_bytes, recursiveFileLookup=True
        ).parquet(pattern)


SNAPSHOT = Dataset("poi_snapshot", schemas.SITE_RECORD)
HISTORY = Dataset("poi_history", schemas.SITE_HISTORY)
UPDATES = Dataset("poi_updates", schemas.SITE_UPDATE)
LANDING_FILES = Dataset("landing_files", schemas.LANDING_FILE)
API_RESPONSES = Dataset("api_responses", schemas.API_RESPONSE)
ZONES = Dataset("zone_polygons", schemas.ZONE_POLYGON)
STATES = Dataset("state_names", schemas.STATE_NAME)
