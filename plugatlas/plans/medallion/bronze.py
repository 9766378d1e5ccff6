"""Bronze layer: the complete, raw site records of one snapshot, with lineage columns."""

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from plugatlas.functions.equipment import site_evse_count
from plugatlas.functions.times import (
    timestamp_literal,
    utc_now_truncated,
    parse_registry_timestamp,
)
from plugatlas.jobs import job
from plugatlas.operators.documents import (
    infer_record_schema,
    max_records_per_document,
    explode_site_records,
)
from plugatlas.operators.ordering import with_global_row_number
from plugatlas.operators.records import site_columns
from plugatlas.schemas import SITE_JSON
from plugatlas.sources import landing
from plugatlas.sources.datasets import HISTORY, LANDING_FILES, SNAPSHOT, snapshot_time
from plugatlas.storage.scratch import materialize_with_metrics, temporary_checkpoints
from plugatlas.storage.tables import Version
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze_poi"
FILE_QUARANTINE_TABLE = "landing_quarantine"
SOURCE_NAME = "REGISTRY_API"

# Bronze table label that stores the record schema with the original JSON key names.
RECORD_SCHEMA = "record_schema"

# Fraction of bad files above which a load fails: the default, and one that tolerates any number of them.
MAX_BAD_SHARE, ANY_SHARE = 0.1, 1.0


class BadSnapshotError(ValueError):
    """Raised when too many of a snapshot's files cannot be loaded."""


def with_lineage(
    records: DataFrame, storage_path: Column, ingest_time: datetime | None = None
) -> DataFrame:
    """Parse the creation timestamp and add the file path, source name and ingest time lineage columns."""
    lineage_cols = {
        "datecreated": parse_registry_timestamp(col("datecreated")),
        "storage_path": storage_path,
        "source_name": lit(SOURCE_NAME),
        "ingest_timestamp": timestamp_literal(ingest_time or utc_now_truncated()),
    }
    return records.withColumns(lineage_cols).withColumnRenamed(
        "datecreated", "created_timestamp"
    )


def to_bronze(records: DataFrame, ingest_time: datetime | None = None) -> DataFrame:
    """Convert site records read directly from Parquet files to bronze rows."""
    return with_lineage(records, col("_metadata.file_path"), ingest_time)


def read_current_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot from the raw datasets as bronze rows."""
    return to_bronze(SNAPSHOT.read(spark, data_dir), snapshot_time(spark))


def read_latest_archived_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest archived snapshot as bronze rows."""
    history = HISTORY.read(spark, data_dir)
    latest_snapshot = history.filter(
        col("snapshot_at") == history.agg(F.max("snapshot_at")).scalar()
    )
    return to_bronze(latest_snapshot, snapshot_time(spark)).drop("snapshot_at")


@temporary_checkpoints()
def load_bronze(
    warehouse: Warehouse,
    files: DataFrame,
    ingest_time: datetime | None = None,
    *,
    snapshot: str | None = None,
    keep_unknown: bool = False,
    max_bad_share: float = MAX_BAD_SHARE,
    labels: dict[str, Any] | None = None,
) -> Version:
    """Overwrite bronze with a landed snapshot, by default the most recently modified one.

    Files are validated first, and bad files are written to the quarantine table. If their fraction exceeds
    ``max_bad_share``, the load fails and bronze is left unchanged. ``keep_unknown`` enables schema inference
    to preserve fields newly added by the registry.
    """
    snapshot = landing.find_latest_snapshot(files) if snapshot is None else snapshot
    parsed_files, metrics = materialize_with_metrics(
        landing.parse_files(landing.snapshot_files(files, snapshot)),
        files=count("*"),
        bad=count_if("quarantined"),
        largest=max_records_per_document(),
    )
    bad_count = metrics["bad"]
    file_count = metrics["files"]
    if file_count == 0:
        raise landing.NoSnapshotError(
            f"Snapshot {snapshot} has no file whose name ends in '.json'"
        )
    warehouse.table(FILE_QUARANTINE_TABLE).replace(
        landing.quarantined_files(parsed_files)
    )
    if bad_count > max_bad_share * file_count:
        raise BadSnapshotError(
            f"{bad_count} of the {file_count} files of snapshot {snapshot} cannot be loaded"
        )
    if bad_count:
        log.warning(
            "Quarantined %d of the %d files of snapshot %s",
            bad_count,
            file_count,
            snapshot,
        )
    schema = infer_record_schema(parsed_files) if keep_unknown else SITE_JSON
    records = explode_site_records(
        parsed_files, "file_path", schema=schema, largest=metrics["largest"]
    )
    bronze = with_lineage(records, col("file_path"), ingest_time).drop("file_path")
    return warehouse.table(BRONZE_TABLE).replace(
        bronze, **(labels or {}), **{RECORD_SCHEMA: schema.jsonValue()}
    )


def list_snapshots(files: DataFrame) -> DataFrame:
    """Return the file counts, size and latest file of each snapshot that contains a JSON file."""
    is_json = landing.is_json_file()
    folder_stats = files.groupBy(landing.snapshot_folder().alias("folder")).agg(
        count_if(is_json).alias("json_files"),
        count_if(~is_json).alias("ignored_files"),
        zeroifnull(F.sum(when(is_json, octet_length("file_text")))).alias("json_bytes"),
        landing.latest_json_file()["file_path"].alias("newest_file"),
        landing.latest_json_file()["modified_at"].alias("newest_modified_at"),
    )
    latest_path = files.agg(landing.latest_json_file()["file_path"]).scalar()
    return folder_stats.filter(col("json_files") > 0).withColumn(
        "is_latest", col("newest_file") == latest_path
    )


@job
def landing_snapshot_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed snapshots and flag the one that would be loaded by default."""
    return list_snapshots(LANDING_FILES.read(spark, data_dir))


@job
def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest landed snapshot into bronze and return the stored records' main fields and lineage."""
    warehouse = Warehouse.scratch(spark)
    load_bronze(
        warehouse,
        LANDING_FILES.read(spark, data_dir),
        snapshot_time(spark),
        max_bad_share=ANY_SHARE,
    )
    warehouse.publish_table(BRONZE_TABLE)
    site_cols = ("id", "uuid", "created_timestamp", "dateplanned", "town", "operator")
    lineage = ("storage_path", "source_name", "ingest_timestamp")
    return warehouse.read(BRONZE_TABLE).select(
        *site_columns(*site_cols, connection_count=site_evse_count()), *lineage
    )


@job
def bronze_sorted_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current snapshot to bronze and return its records with row numbers in id order."""
    bronze = Warehouse.scratch(spark).replace(
        BRONZE_TABLE, read_current_bronze(spark, data_dir)
    )
    output_cols = site_columns(
        "id", "uuid", "created_timestamp", "town", connection_count=site_evse_count()
    )
    records = bronze.select(*output_cols)
    return with_global_row_number(records, ["id"], "row_no").select(
        "row_no", *records.columns
    )
