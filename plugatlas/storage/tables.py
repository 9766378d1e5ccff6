"""Versioned tables with atomic commits that need no table format library on the classpath.

Overwriting a directory deletes the old data before the new data exists. Instead, each write goes to a new
directory and is committed by a numbered manifest under ``_versions`` that lists the table's data directories.
A write that fails before its manifest is created leaves the table unchanged. Concurrent writers are not supported.
"""

import dataclasses
import json
import logging
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.types import BooleanType, StructField, StructType

from plugatlas.operators.summaries import union_all
from plugatlas.sizing import broadcast_if_small
from plugatlas.storage.files import Location

log = logging.getLogger(__name__)

# Once this many change batches accumulate, the newest and smallest are compacted into one.
MAX_BATCHES = 16

_TOMBSTONE_COLUMN = "_removed"

# Marker file in a published directory that records its original data directory name.
_HOME = "_HOME"


@dataclasses.dataclass(frozen=True)
class Version:
    """A committed table version. ``labels`` holds writer-supplied metadata, such as the input it processed."""

    number: int
    schema: str
    base: str
    base_rows: int
    format: str = "parquet"
    # Directory and row count of each change batch merged on top of the base, oldest first.
    batches: Sequence[tuple[str, int]] = ()
    keys: Sequence[str] = ()
    labels: dict[str, Any] = dataclasses.field(default_factory=dict)

    @property
    def merged_rows(self) -> int:
        return sum(row_count for _, row_count in self.batches)


class Table:
    """A path-based versioned table. If ``published_at`` is set, one version can be moved to that stable path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        format: str = "parquet",
        published_at: str | None = None,
        max_merged_rows: int = 1_000_000,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.format = format
        self.published_at = published_at
        self.max_merged_rows = max_merged_rows
        self._root = Location(spark, self.path)
        self._versions = self._root / "_versions"

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (latest by default), or ``None`` if the table has never been written."""
        manifest_name = (
            _version_file(number) if number else self._versions.last_name("*.json")
        )
        return (
            Version(**json.loads((self._versions / manifest_name).read_text()))
            if manifest_name
            else None
        )

    def labels(self) -> dict[str, Any]:
        """Return the labels of the latest version."""
        version = self.version()
        return version.labels if version else {}

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version (latest by default). Later writes do not affect the result; publishing can invalidate it."""
        version = self._required(number)
        base_df = self._scan(version.base, version)
        if not version.batches:
            return base_df
        unchanged_df = (
            self._unchanged(base_df, version) if version.base_rows else base_df
        )
        return unchanged_df.unionByName(
            _drop_tombstones(self._changes(version, version.batches))
        )

    def data_path(self, number: int | None = None) -> str:
        """Return a version's data directory, for readers that do not use this class."""
        version = self._required(number)
        if version.batches:
            raise ValueError(f"{self.path} has merged changes; compact it first")
        return self._find(version.base)

    def unused_paths(self) -> list[str]:
        """List data directories from superseded or uncommitted writes, for a retention policy to clean up."""
        version = self._required()
        referenced_folders = {version.base, *(folder for folder, _ in version.batches)}
        return [
            f"{self.path}/{name}"
            for name in self._root.names("data-*")
            if name not in referenced_folders
        ]

    def replace(self, rows: DataFrame, **labels: Any) -> Version:
        """Overwrite the table with ``rows`` by committing a new version."""
        previous = self.version()
        folder, row_count = self._write(rows, self.format)
        number = previous.number + 1 if previous else 1
        log.info("Wrote %d rows to %s", row_count, self.path)
        return self._commit(
            Version(
                number,
                rows.schema.json(),
                folder,
                row_count,
                self.format,
                labels=labels,
            )
        )

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        removed: Column | None = None,
        **labels: Any,
    ) -> Version:
        """Upsert ``changes_df``, replacing all rows for each of its keys. Rows matching ``removed`` are tombstones.

        Each batch writes only its own rows. Accumulated batches are periodically compacted first, either into one
        batch or into the base once they exceed both ``max_merged_rows`` and 10% of it. Keys must not be null.
        """
        flagged_df = changes_df.withColumn(
            _TOMBSTONE_COLUMN, lit(False) if removed is None else removed
        )
        flagged_df = flagged_df.sortWithinPartitions(*keys)
        version = self.version()
        if version is None:
            return self.replace(_drop_tombstones(flagged_df), **labels)
        if version.batches and list(version.keys) != list(keys):
            raise ValueError(f"{self.path} is merged by {version.keys}, not by {keys}")
        if version.merged_rows > max(self.max_merged_rows, version.base_rows // 10):
            version = self.compact()
        existing_batches = (
            self._fold_newest(version)
            if len(version.batches) >= MAX_BATCHES
            else version.batches
        )
        folder, row_count = self._write(
            flagged_df.select(*_parse_schema(version).names, _TOMBSTONE_COLUMN),
            version.format,
        )
        log.info("Merged %d rows into %s", row_count, self.path)
        updated_fields = {
            "batches": [*existing_batches, (folder, row_count)],
            "keys": list(keys),
            "labels": labels,
        }
        return self._commit(
            dataclasses.replace(version, number=version.number + 1, **updated_fields)
        )

    def compact(self) -> Version:
        """Compact change batches into the base, sorting each file by key so lookups can skip most pages."""
        version = self._required()
        if not version.batches:
            return version
        return self.replace(
            self.read().sortWithinPartitions(*version.keys), **version.labels
        )

    def publish(self, number: int | None = None) -> Version:
        """Move a version (latest by default) to ``published_at``, moving any previously published version back.

        If interrupted between the two moves, the published path is missing until this is called again.
        """
        version = self._required(number)
        source_path = self.data_path(number)
        if source_path != self.published_at:
            published_dir = Location(self.spark, self.published_at)
            source_dir = Location(self.spark, source_path)
            if not (source_dir / _HOME).exists():
                (source_dir / _HOME).write_new_text(version.base)
            if (published_dir / _HOME).exists():
                published_dir.move_to(self._root / (published_dir / _HOME).read_text())
            source_dir.move_to(published_dir)
        return version

    def _required(self, number: int | None = None) -> Version:
        version = self.version(number)
        if version is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return version

    def _find(self, folder: str) -> str:
        marker_file = (
            Location(self.spark, f"{self.published_at}/{_HOME}")
            if self.published_at
            else None
        )
        is_published = (
            marker_file and marker_file.exists() and marker_file.read_text() == folder
        )
        return self.published_at if is_published else f"{self.path}/{folder}"

    def _scan(
        self, folder: str, version: Version, *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*_parse_schema(version), *extra_fields])
        return (
            self.spark.read.format(version.format)
            .schema(schema)
            .load(self._find(folder))
        )

    def _unchanged(self, base_df: DataFrame, version: Version) -> DataFrame:
        """Return base rows whose key is not in any change batch. Batch order is irrelevant to this anti join."""
        keys = union_all(
            self._scan(folder, version).select(*version.keys)
            for folder, _ in version.batches
        )
        changed_keys_df = broadcast_if_small(keys, version.merged_rows)
        return base_df.join(changed_keys_df, list(version.keys), "left_anti").select(
            *base_df.columns
        )

    def _changes(
        self, version: Version, batches: Sequence[tuple[str, int]]
    ) -> DataFrame:
        """Return each key's rows, including tombstones, from the latest of ``batches`` that contains the key."""
        batch_dfs = [
            self._scan(folder, version, StructField(_TOMBSTONE_COLUMN, BooleanType()))
            for folder, _ in batches
        ]
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        changes_df = union_all(
            df.withColumn("_batch", lit(i)) for i, df in enumerate(batch_dfs)
        )
        recency_rank = rank().over(
            Window.partitionBy(*version.keys).orderBy(desc("_batch"))
        )
        return (
            changes_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_batch", "_age")
        )

    def _fold_newest(self, version: Version) -> list[tuple[str, int]]:
        """Compact the newest batches into one and return the updated batch list.

        Start at the first batch no larger than all later ones combined, so each compaction doubles a batch's size.
        """
        sizes = [row_count for _, row_count in version.batches]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return [
            *version.batches[:start],
            self._write(
                self._changes(version, version.batches[start:]), version.format
            ),
        ]

    def _write(self, rows: DataFrame, format: str) -> tuple[str, int]:
        folder = f"data-{uuid.uuid4().hex}"
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.format(format).save(
            f"{self.path}/{folder}"
        )
        return folder, observation.get["rows"]

    def _commit(self, version: Version) -> Version:
        manifest = self._versions / _version_file(version.number)
        manifest.write_new_text(json.dumps(dataclasses.asdict(version)))
        return version


def _version_file(number: int) -> str:
    return f"{number:012d}.json"


def _parse_schema(version: Version) -> StructType:
    return StructType.fromJson(json.loads(version.schema))


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
