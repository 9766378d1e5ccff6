"""Validate landing files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from plugatlas.jobs import job
from plugatlas.plans.medallion.bronze import FILE_QUARANTINE_TABLE
from plugatlas.sources.datasets import LANDING_FILES
from plugatlas.sources.landing import parse_files, quarantined_files
from plugatlas.storage.scratch import materialize
from plugatlas.storage.warehouse import Warehouse


def validate_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return a validation result per file, and write invalid files unchanged to the quarantine table."""
    parsed = parse_files(files).withColumn("record_count", array_size("records"))
    results = materialize(parsed.drop("records"))
    warehouse.replace(FILE_QUARANTINE_TABLE, quarantined_files(results))
    return results.select("file_path", "verdict", "record_count", "quarantined")


@job
def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landing file is a single JSON array of records, and quarantine those that are not."""
    return validate_files(LANDING_FILES.read(spark, data_dir), Warehouse.scratch(spark))
