"""Readers for the landing area: one directory per snapshot, with a JSON array of site records in each file.

Jobs read the area as rows of ``file_path``, ``modified_at`` and ``file_text``, either from the file system or
from an archive table. A top-level ``.json`` file is treated as its own snapshot. Collected snapshots are
stored as Spark part files in a ``pages.json`` dataset directory.
"""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from plugatlas.functions.times import from_micros
from plugatlas.operators.documents import LOADABLE_STATUSES, validate_documents
from plugatlas.sizing import STREAM_BATCH_BYTES, ensure_parallelism
from plugatlas.storage.files import Location

# Snapshots are named after their collection time in UTC.
SNAPSHOT_NAME_FORMAT = "%Y-%m-%dT%H_%M_%SZ"

PAGES_FOLDER = "pages.json"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class NoSnapshotError(FileNotFoundError):
    """Raised when the landing area contains no JSON files."""


def snapshot_name(collected_at: datetime) -> str:
    return collected_at.astimezone(UTC).strftime(SNAPSHOT_NAME_FORMAT)


def snapshot_folder() -> Column:
    """Extract the snapshot name from ``file_path``."""
    return substring_index("file_path", "/", 1)


def is_json_file() -> Column:
    """Match the files to ingest: ``.json`` files and collected pages. Drafts and notes have other extensions."""
    path = col("file_path")
    return path.endswith(".json") | path.contains(f"/{PAGES_FOLDER}/part-")


def latest_json_file() -> Column:
    """Aggregate to the ``modified_at`` and ``file_path`` of the last modified JSON file, breaking ties by path."""
    return F.max(when(is_json_file(), struct("modified_at", "file_path")))


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory recursively, skipping hidden files."""
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(landing_dir))
    )
    files_df = _as_landing_rows(binary_df, landing_dir)
    input_files = binary_df._jdf.inputFiles()
    if binary_df.count() == len(input_files):
        return files_df
    # Spark lists zero-byte files but returns no rows for them. They are failed uploads and must be reported.
    jvm = spark._jvm
    root = Location(spark, landing_dir)
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )
    empty_paths = (
        uris_df.select(_relative_file_path(col("value"), root))
        .subtract(files_df.select("file_path"))
        .collect()
    )
    empty_file_rows = [
        (path, from_micros(1000 * (root / path).modified_millis()), "")
        for (path,) in empty_paths
    ]
    return files_df.unionByName(spark.createDataFrame(empty_file_rows, files_df.schema))


def stream_landing(
    spark: SparkSession, landing_dir: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read a landing directory as a file stream."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # Files copied in late keep their original modification times, so raise maxFileAge to avoid skipping them.
    reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _as_landing_rows(reader.load(str(landing_dir)), landing_dir)


def _as_landing_rows(binary_df: DataFrame, landing_dir: str) -> DataFrame:
    # Deriving the path from file metadata lets path filters prune the listing before any file is read.
    return binary_df.select(
        _relative_file_path(
            col("_metadata.file_path"), Location(binary_df.sparkSession, landing_dir)
        ),
        col("modificationTime").alias("modified_at"),
        col("content").cast("string").alias("file_text"),
    )


def _relative_file_path(uri: Column, root: Location) -> Column:
    """Convert a file URI to a path relative to the landing directory."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(
        decoded, f"^[^/]*(//[^/]*)?{re.escape(root.absolute_path())}/", ""
    ).alias("file_path")


def find_latest_snapshot(files_df: DataFrame) -> str:
    """Return the name of the most recently modified snapshot, which may not be the last in name order."""
    latest_path = files_df.agg(latest_json_file()["file_path"]).first()[0]
    if latest_path is None:
        raise NoSnapshotError(
            "The landing area holds no file whose name ends in '.json'"
        )
    return latest_path.partition("/")[0]


def snapshot_files(files_df: DataFrame, snapshot: str) -> DataFrame:
    """Filter to one snapshot's JSON files, using a predicate that can be pushed down to the scan."""
    path = col("file_path")
    return files_df.filter(
        (path.startswith(f"{snapshot}/") | (path == snapshot)) & is_json_file()
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into ``verdict``, ``quarantined`` and ``records``. Only quarantined files keep their text."""
    parsed_df = validate_documents(
        ensure_parallelism(files_df), when(is_json_file(), col("file_text"))
    )
    is_quarantined = is_json_file() & ~col("verdict").isin(*LOADABLE_STATUSES)
    return parsed_df.select(
        "file_path",
        when(is_json_file(), col("verdict")).otherwise("ignored").alias("verdict"),
        is_quarantined.alias("quarantined"),
        "records",
        when(is_quarantined, col("file_text")).alias("file_text"),
    )


def quarantined_files(parsed_df: DataFrame) -> DataFrame:
    """Return the path, validation status and raw text of each quarantined file."""
    return parsed_df.filter("quarantined").select("file_path", "verdict", "file_text")
