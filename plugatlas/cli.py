"""Collect, load and analyse a registry of electric-vehicle charging sites."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from plugatlas.functions.times import utc_now_truncated
from plugatlas.jobs import discover_jobs
from plugatlas.plans.medallion.bronze import MAX_BAD_SHARE
from plugatlas.plans.medallion.collection import CollectionResult, land_responses
from plugatlas.plans.medallion.refresh import (
    TABLE_ID_COLUMNS,
    WarehouseRefresh,
    register_tables,
)
from plugatlas.plans.medallion.silver import CONNECTOR
from plugatlas.plans.medallion.workflow import run_workflow
from plugatlas.session import build_session, temporary_defaults
from plugatlas.sources.datasets import (
    API_RESPONSES,
    SNAPSHOT,
    SNAPSHOT_TIME_SETTING,
    UPDATES,
    ZONES,
)
from plugatlas.sources.landing import read_landing, stream_landing
from plugatlas.sources.registry import DEFAULT_MAX_RESULTS, RegistryService
from plugatlas.storage.warehouse import Warehouse
from plugatlas.streaming.bronze_history import BronzeHistory
from plugatlas.streaming.capacity_drops import CapacityDrops
from plugatlas.streaming.connector_feed import ConnectorFeed
from plugatlas.streaming.edit_sessions import EditSessions
from plugatlas.streaming.hourly_activity import HourlyActivity
from plugatlas.streaming.latest_sites import LatestSites
from plugatlas.streaming.power_distribution import LivePowerDistribution

# Read the API key from the environment to keep it out of process lists and job history.
API_KEY_VARIABLE = "REGISTRY_API_KEY"

# Exit codes for the scheduler: the latest run did not land, or it landed but hit the result limit.
EXIT_NOT_LANDED, EXIT_INCOMPLETE = 1, 3

# Streams that consume the edit feed, each with the additional datasets it requires.
EDIT_STREAMS = {
    "connectors": (ConnectorFeed, [ZONES]),
    "latest-sites": (LatestSites, []),
    "power-distribution": (LivePowerDistribution, [SNAPSHOT]),
    "hourly-activity": (HourlyActivity, []),
    "edit-sessions": (EditSessions, []),
    "capacity-drops": (CapacityDrops, [SNAPSHOT]),
}


def list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job_func in discover_jobs().items():
        print(f"{name:32}{job_func.__doc__}")


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job on the raw datasets."""
    spark = build_session()
    snapshot_time = options.ingest_time or utc_now_truncated()
    with temporary_defaults(spark, {SNAPSHOT_TIME_SETTING: snapshot_time.isoformat()}):
        result_df = discover_jobs()[options.job](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def collect(options: argparse.Namespace) -> int:
    """Land a snapshot from the registry. Fails if the latest run does not land or may be incomplete."""
    spark = build_session()
    collection = land_responses(
        _create_registry_service(spark, options).responses(spark), options.landing
    )
    collection.report.orderBy("run_at").show()
    return _get_exit_code(collection)


def refresh(options: argparse.Namespace) -> None:
    """Rebuild the warehouse from the latest landed snapshot."""
    spark = build_session()
    _print_row_counts(
        _create_refresh(spark, options).from_landing(
            read_landing(spark, options.landing), options.snapshot
        )
    )


def workflow(options: argparse.Namespace) -> int:
    """Collect a snapshot, then rebuild the warehouse. Fails if the latest run is not loaded into the warehouse."""
    spark = build_session()
    collection, row_counts = run_workflow(
        _create_registry_service(spark, options),
        options.landing,
        _create_refresh(spark, options),
    )
    _print_row_counts(row_counts)
    return _get_exit_code(collection)


def run_sql(options: argparse.Namespace) -> None:
    """Register a warehouse's tables and views, and run a query on them."""
    spark = build_session()
    register_tables(Warehouse(spark, options.warehouse, options.database))
    spark.sql(options.query).show(options.rows, truncate=40)


def stream_files(options: argparse.Namespace) -> None:
    """Append the landed files to a bronze history table."""
    spark = build_session()
    BronzeHistory(spark, options.folder).start(
        stream_landing(spark, options.landing), options.every
    ).awaitTermination()


def stream_edits(options: argparse.Namespace) -> None:
    """Run the selected streaming query on the edit feed."""
    spark = build_session()
    stream_cls, datasets = EDIT_STREAMS[options.stream]
    stream = stream_cls(
        spark,
        *(dataset.read(spark, options.data) for dataset in datasets),
        folder=options.folder,
    )
    stream.start(UPDATES.stream(spark, options.data), options.every).awaitTermination()


def _get_exit_code(collection: CollectionResult) -> int:
    return (
        0
        if collection.is_complete
        else EXIT_INCOMPLETE if collection.is_fresh else EXIT_NOT_LANDED
    )


def _create_registry_service(
    spark: SparkSession, options: argparse.Namespace
) -> RegistryService:
    recorded_df = (
        API_RESPONSES.read_path(spark, options.recorded) if options.recorded else None
    )
    api_key = os.environ.get(API_KEY_VARIABLE)
    return RegistryService(
        options.url, api_key, options.countries, options.max_results, recorded_df
    )


def _create_refresh(
    spark: SparkSession, options: argparse.Namespace
) -> WarehouseRefresh:
    return WarehouseRefresh(
        Warehouse(spark, options.warehouse, options.database, options.format),
        ZONES.read_path(spark, options.zones),
        ingest_time=options.ingest_time,
        resume=options.resume,
        stop_after=options.stop_after,
        keep_unknown=options.keep_unknown,
        max_bad_share=options.max_bad_share,
    )


def _print_row_counts(row_counts: dict[str, int]) -> None:
    for table, count in row_counts.items():
        print(f"{table:20}{count:>15,} rows")


def _build_parser() -> argparse.ArgumentParser:
    data, landing, service, warehouse, loading, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder of the raw datasets")
    landing.add_argument("--landing", required=True, help="landing folder")
    source_group = service.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url",
        help=f"address of the service; the key is taken from {API_KEY_VARIABLE}",
    )
    source_group.add_argument("--recorded", help="Parquet table of recorded responses")
    service.add_argument("--countries", nargs="+", default=["US"])
    service.add_argument(
        "--max-results",
        type=int,
        default=DEFAULT_MAX_RESULTS,
        help="result cap per request",
    )
    warehouse.add_argument("--warehouse", required=True, help="warehouse folder")
    warehouse.add_argument(
        "--database", help="catalog database in which to publish the names"
    )
    loading.add_argument(
        "--zones", required=True, help="Parquet table of time-zone polygons"
    )
    loading.add_argument(
        "--ingest-time",
        type=datetime.fromisoformat,
        help="UTC unless it says otherwise; default now",
    )
    loading.add_argument(
        "--format", default="parquet", help="file format of the tables, such as orc"
    )
    loading.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages finished for the same input",
    )
    loading.add_argument(
        "--stop-after",
        choices=TABLE_ID_COLUMNS,
        default=CONNECTOR,
        help="last table to build",
    )
    loading.add_argument(
        "--keep-unknown",
        action="store_true",
        help="infer the schema and keep unknown fields",
    )
    loading.add_argument(
        "--max-bad-share",
        type=float,
        default=MAX_BAD_SHARE,
        help="share of bad files to tolerate",
    )
    streaming.add_argument(
        "--folder", required=True, help="folder of the stream's checkpoint and tables"
    )
    streaming.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    parser = argparse.ArgumentParser(prog="plugatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", list_jobs)
    run = add_command("run", run_job, data)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument(
        "--ingest-time",
        type=datetime.fromisoformat,
        help="UTC unless it says otherwise; default now",
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    add_command("collect", collect, service, landing)
    add_command("refresh", refresh, landing, warehouse, loading).add_argument(
        "--snapshot", help="load this one instead"
    )
    add_command("workflow", workflow, service, landing, warehouse, loading)
    sql = add_command("sql", run_sql, warehouse)
    sql.add_argument("query")
    sql.add_argument("--rows", type=int, default=20, help="rows to show")
    add_command("stream-files", stream_files, landing, streaming)
    add_command("stream-edits", stream_edits, data, streaming).add_argument(
        "stream", choices=EDIT_STREAMS
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plugatlas").setLevel(logging.INFO)
    return options.action(options) or 0
