"""Scheduled workflow: fetch a registry snapshot, write it to the landing zone and refresh the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from plugatlas.functions.times import timestamp_literal
from plugatlas.jobs import job
from plugatlas.operators.summaries import create_literal_df
from plugatlas.plans.medallion.collection import CollectionResult, land_responses
from plugatlas.plans.medallion.refresh import WarehouseRefresh, table_sizes
from plugatlas.sources.datasets import API_RESPONSES, ZONES, snapshot_time
from plugatlas.sources.landing import read_landing, snapshot_name
from plugatlas.sources.registry import RegistryService
from plugatlas.storage.scratch import scratch_folder
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_workflow(
    service: RegistryService, landing_dir: str, refresh: WarehouseRefresh
) -> tuple[CollectionResult, dict[str, int]]:
    """Fetch, land and load a snapshot. Each stage reads the previous stage's stored output; an error aborts the rest.

    Only a run landed by this call is loaded. If there is none, the warehouse is unchanged, so an older snapshot
    never gets a new ingest time. Returns the collection result and the row counts of the new tables.
    """
    spark = refresh.warehouse.spark
    collection = land_responses(service.responses(spark), landing_dir)
    if not collection.landed:
        log.error("No run has landed, so the warehouse is unchanged")
        return collection, {}
    latest_landed_run = collection.landed[-1]
    if not collection.is_fresh:
        log.error(
            "The run of %s failed; loading the older run of %s",
            collection.failed[-1],
            latest_landed_run,
        )
    if latest_landed_run in collection.incomplete:
        log.error(
            "The run of %s reached the result cap, so the warehouse may lack sites",
            latest_landed_run,
        )
    return collection, refresh.from_landing(
        read_landing(spark, landing_dir), snapshot_name(latest_landed_run)
    )


@job
def api_to_silver_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow from recorded API responses to silver and report row and distinct id counts per table."""
    service = RegistryService(
        countries=None, recorded=API_RESPONSES.read(spark, data_dir)
    )
    refresh = WarehouseRefresh(
        Warehouse.scratch(spark), ZONES.read(spark, data_dir), snapshot_time(spark)
    )
    collection, _ = run_workflow(service, scratch_folder(spark, "landing"), refresh)
    if not collection.landed:
        return create_literal_df(
            spark,
            [],
            "table_name string, run_at timestamp, row_count long, distinct_ids long",
        )
    return table_sizes(
        refresh.warehouse,
        lambda name: {"run_at": timestamp_literal(collection.landed[-1])},
    )
