"""Full warehouse refresh: bronze, then the three silver tables, then the gold views.

Each completed stage labels its table with the load id and input fingerprint, so no other state is needed
to resume. Tables are published only after all four are built, so an interrupted refresh leaves readers
on the previous load.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit, zeroifnull

from plugatlas.functions.times import utc_now_truncated
from plugatlas.jobs import job
from plugatlas.operators.summaries import fingerprint, summarize_each
from plugatlas.plans.medallion.bronze import (
    ANY_SHARE,
    BRONZE_TABLE,
    MAX_BAD_SHARE,
    to_bronze,
    load_bronze,
)
from plugatlas.plans.medallion.gold import publish_gold
from plugatlas.plans.medallion.silver import CONNECTOR, EVSE, LOCATION, SILVER_STAGES
from plugatlas.sizing import ensure_parallelism
from plugatlas.sources import landing
from plugatlas.sources.datasets import LANDING_FILES, SNAPSHOT, ZONES, snapshot_time
from plugatlas.storage.tables import Version
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Id column of each refreshed table, in build order.
TABLE_ID_COLUMNS = {
    BRONZE_TABLE: "id",
    LOCATION: "location_id",
    EVSE: "evse_id",
    CONNECTOR: "connector_id",
}

# Control total for each table and view, chosen to detect failures in its most error-prone step.
CONTROL_TOTALS = {
    BRONZE_TABLE: "count(created_timestamp)",
    LOCATION: "count(timezone)",
    EVSE: "count(location_id)",
    CONNECTOR: "count(connector_id)",
    "charger_master_info": "count(power_kw)",
    "charger_count_by_state": "sum(charger_count)",
    "charger_power_distribution": "sum(charger_count)",
    "charging_stations_over_time": "sum(stations_commissioned)",
    "key_metrics": "sum(total_charging_stations)",
}

_StoreBronze = Callable[[datetime, dict[str, Any]], Version]


@dataclass(frozen=True)
class WarehouseRefresh:
    """A single warehouse refresh attempt. Its methods return the row count of each completed table.

    ``resume`` reuses the completed stages and ingest time of an earlier attempt on the same input.
    ``stop_after`` names the last table to build, so a refresh can be split across maintenance windows.
    ``keep_unknown`` and ``max_bad_share`` are passed to ``load_bronze``.
    """

    warehouse: Warehouse
    zones: DataFrame
    ingest_time: datetime | None = None
    resume: bool = False
    stop_after: str = CONNECTOR
    keep_unknown: bool = False
    max_bad_share: float = MAX_BAD_SHARE

    def from_landing(
        self, files: DataFrame, snapshot: str | None = None
    ) -> dict[str, int]:
        """Refresh from a landing zone snapshot, defaulting to the most recently modified one."""
        snapshot = landing.find_latest_snapshot(files) if snapshot is None else snapshot
        options = {
            "snapshot": snapshot,
            "keep_unknown": self.keep_unknown,
            "max_bad_share": self.max_bad_share,
        }
        file_listing = landing.snapshot_files(files, snapshot).select(
            "file_path", "modified_at"
        )
        return self._run(
            file_listing.withColumn("keep_unknown", lit(self.keep_unknown)),
            lambda ingest_time, labels: load_bronze(
                self.warehouse, files, ingest_time, labels=labels, **options
            ),
        )

    def from_records(self, path: str) -> dict[str, int]:
        """Refresh from already parsed site records in a Parquet file or directory."""
        spark = self.warehouse.spark
        bronze = self.warehouse.table(BRONZE_TABLE)
        file_listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        records = SNAPSHOT.read_path(spark, path)
        return self._run(
            file_listing.select("path", "length", "modificationTime"),
            lambda ingest_time, labels: bronze.replace(
                ensure_parallelism(to_bronze(records, ingest_time)), **labels
            ),
        )

    def _run(
        self, file_listing: DataFrame, store_bronze: _StoreBronze
    ) -> dict[str, int]:
        input_fingerprint = fingerprint(file_listing, self.zones)
        completed = self._finished_stages(input_fingerprint) if self.resume else {}
        labels = self._labels(input_fingerprint, completed)
        if BRONZE_TABLE not in completed:
            completed[BRONZE_TABLE] = store_bronze(
                datetime.fromisoformat(labels["ingest_time"]), labels
            )
        bronze = self.warehouse.table(BRONZE_TABLE).read(completed[BRONZE_TABLE].number)
        upstream = self.zones
        for name, build in SILVER_STAGES.items():
            table = self.warehouse.table(name)
            if name not in completed:
                if self.stop_after in completed:
                    break
                upstream_versions = {
                    stage: version.number for stage, version in completed.items()
                }
                completed[name] = table.replace(
                    build(bronze, upstream), **labels, built_on=upstream_versions
                )
            upstream = table.read(completed[name].number)
        if CONNECTOR in completed:
            register_tables(self.warehouse)
        return {name: version.base_rows for name, version in completed.items()}

    def _finished_stages(self, input_fingerprint: str) -> dict[str, Version]:
        """Return the consecutive stages, starting at bronze, completed by a single earlier load of this input."""
        completed: dict[str, Version] = {}
        for name in TABLE_ID_COLUMNS:
            version = self.warehouse.table(name).version()
            if not version or version.labels.get("input") != input_fingerprint:
                break
            if (
                completed
                and version.labels["load"] != completed[BRONZE_TABLE].labels["load"]
            ):
                break
            log.info("Keeping %s from attempt %d", name, version.labels["attempt"])
            completed[name] = version
        return completed

    def _labels(
        self, input_fingerprint: str, completed: dict[str, Version]
    ) -> dict[str, Any]:
        previous_labels = completed[BRONZE_TABLE].labels if completed else {}
        return {
            "input": input_fingerprint,
            "load": previous_labels.get("load", uuid.uuid4().hex),
            "ingest_time": previous_labels.get(
                "ingest_time", (self.ingest_time or utc_now_truncated()).isoformat()
            ),
            "attempt": 1
            + max(
                (version.labels["attempt"] for version in completed.values()), default=0
            ),
        }


def register_tables(warehouse: Warehouse) -> None:
    """Publish the tables from the last complete load and the gold views. Can be called from any session."""
    versions = dict.fromkeys(SILVER_STAGES) | warehouse.table(CONNECTOR).labels().get(
        "built_on", {}
    )
    for name, version_number in versions.items():
        warehouse.publish_table(name, version_number)
    publish_gold(warehouse)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total of each published table and view."""
    return summarize_each(
        {name: warehouse.read(name) for name in CONTROL_TOTALS},
        "object_name",
        lambda name: {
            "row_count": count("*"),
            "control_total": zeroifnull(expr(CONTROL_TOTALS[name])),
        },
    )


def table_sizes(
    warehouse: Warehouse, get_metadata: Callable[[str], dict[str, Column]]
) -> DataFrame:
    """Return row and distinct id counts per published table, preceded by the literal columns from ``get_metadata``."""
    return summarize_each(
        {name: warehouse.read(name) for name in TABLE_ID_COLUMNS},
        "table_name",
        lambda name: get_metadata(name)
        | {
            "row_count": count("*"),
            "distinct_ids": count_distinct(TABLE_ID_COLUMNS[name]),
        },
    )


@job
def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table from the latest landed snapshot, publish the views and report control totals."""
    warehouse = Warehouse.scratch(spark)
    refresh = WarehouseRefresh(
        warehouse,
        ZONES.read(spark, data_dir),
        snapshot_time(spark),
        max_bad_share=ANY_SHARE,
    )
    refresh.from_landing(LANDING_FILES.read(spark, data_dir))
    return control_totals(warehouse)


@job
def warehouse_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the site table, resume it and report which attempt built each table."""
    warehouse = Warehouse.scratch(spark)
    zones = ZONES.read(spark, data_dir)
    records_path = SNAPSHOT.path(data_dir)
    WarehouseRefresh(
        warehouse, zones, snapshot_time(spark), stop_after=LOCATION
    ).from_records(records_path)
    WarehouseRefresh(
        Warehouse(spark, warehouse.folder), zones, resume=True
    ).from_records(records_path)
    attempts = {
        name: warehouse.table(name).labels()["attempt"] for name in TABLE_ID_COLUMNS
    }
    return table_sizes(
        warehouse, lambda name: {"built_in_attempt": lit(attempts[name])}
    )
