"""Write registry API responses to the landing zone as snapshots.

A run consists of all requests with the same ``run_at``. Runs are landed atomically, because a partial run
would be misread downstream as deleted sites.
"""

import logging
import math
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    btrim,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    from_json,
    json_array_length,
    lit,
    map_from_arrays,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unix_micros,
    when,
    xxhash64,
)

from plugatlas.functions.equipment import site_evse_count
from plugatlas.functions.times import from_micros, to_utc_ntz
from plugatlas.jobs import job
from plugatlas.operators.records import site_columns
from plugatlas.sources.datasets import API_RESPONSES
from plugatlas.sources.landing import PAGES_FOLDER, snapshot_name
from plugatlas.sources.registry import (
    RegistryService,
    parse_responses,
    read_registry,
    log_request_outcomes,
)
from plugatlas.storage.files import Location
from plugatlas.storage.scratch import scratch_folder
from plugatlas.storage.tables import Table

log = logging.getLogger(__name__)

# JSON array files are not splittable (one task per file), so responses are combined or chunked to about this size.
PAGE_BYTES = 16 << 20

# Tasks commit their own page files (committer v2). This is safe because the staging directory stays hidden
# until the record counts are verified.
_PAGE_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
}


@dataclass(frozen=True)
class CollectionResult:
    """Result of a collection: a report with one row per run, and the run timestamps in ascending order."""

    report: DataFrame
    landed: list[datetime]
    failed: list[datetime]
    # Landed runs that may be missing sites because a request hit its result limit.
    incomplete: list[datetime]

    @property
    def is_fresh(self) -> bool:
        """Whether the latest run has landed."""
        return bool(self.landed) and all(run < self.landed[-1] for run in self.failed)

    @property
    def is_complete(self) -> bool:
        """Whether the latest run has landed with no request hitting its result limit."""
        return self.is_fresh and self.landed[-1] not in self.incomplete


def land_responses(
    responses: DataFrame, landing_dir: str, page_bytes: int = PAGE_BYTES
) -> CollectionResult:
    """Land one snapshot for each run with no failed requests.

    Snapshots are written to a hidden staging directory, verified by record count and renamed into place. An
    existing snapshot with the same name is moved to the hidden ``_superseded`` directory. Every request's
    outcome is logged to ``_requests``.
    """
    spark = responses.sparkSession
    landing = Location(spark, landing_dir)
    requests = log_request_outcomes(
        parse_responses(responses), Table(spark, (landing / "_requests").path)
    )
    run_stats = requests.groupBy("run_at").agg(
        count("*").alias("requests"),
        count_if("failed").alias("failed_requests"),
        count_if("at_cap").alias("capped_requests"),
        (~bool_or("failed")).alias("landed"),
        when(bool_or("failed"), 0)
        .otherwise(F.sum("record_count"))
        .alias("records_landed"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    outcomes = sorted(
        run_stats.withColumn("run", _run()).drop("run_at").collect(),
        key=lambda row: row.run,
    )
    successful_runs = [outcome for outcome in outcomes if outcome.landed]
    if successful_runs:
        staging = landing / f"_staging/{uuid.uuid4().hex}"
        page_counts = {
            outcome.run: math.ceil(outcome.body_bytes / page_bytes)
            for outcome in successful_runs
        }
        written_counts = _write_pages(responses, page_counts, page_bytes, staging.path)
        if written_counts != {
            outcome.run: outcome.records_landed for outcome in successful_runs
        }:
            raise RuntimeError(
                f"The files in {staging.path} do not hold the records that were received"
            )
        for outcome in successful_runs:
            _publish(staging, landing, outcome.run)
    return CollectionResult(
        report=run_stats.select(
            "run_at", _snapshot_name().alias("snapshot_name"), *run_stats.columns[1:-1]
        ),
        landed=[from_micros(outcome.run) for outcome in successful_runs],
        failed=[from_micros(outcome.run) for outcome in outcomes if not outcome.landed],
        incomplete=[
            from_micros(outcome.run)
            for outcome in successful_runs
            if outcome.capped_requests
        ],
    )


def _run() -> Column:
    return unix_micros("run_at")


def _snapshot_name() -> Column:
    """Return the column expression equivalent of ``snapshot_name`` for ``run_at``."""
    timestamp_str = substring(to_utc_ntz(col("run_at")).cast("string"), 1, 19)
    return concat(translate(timestamp_str, " :", "T_"), lit("Z"))


def _write_pages(
    responses: DataFrame, page_counts: dict[int, int], page_bytes: int, folder: str
) -> dict[int, int]:
    """Write each run's records as page files, then read them back and return the record count per run.

    Responses that fit in a page are packed verbatim into shared pages. Larger responses are split at record
    boundaries into dedicated pages.
    """
    spark = responses.sparkSession
    pages_per_run = map_from_arrays(
        lit(list(page_counts)), lit(list(page_counts.values()))
    )
    num_chunks = col("cuts")
    records = col("records")
    sized = responses.filter(_run().isin(*page_counts)).withColumn(
        "cuts", ceil(octet_length("body") / page_bytes)
    )
    parsed = sized.withColumn(
        "records", when(num_chunks > 1, from_json("body", "array<string>"))
    )

    def get_chunk(index: Column) -> Column:
        start, end = (
            floor(size(records) * boundary / num_chunks).cast("int")
            for boundary in (index, index + 1)
        )
        return array_join(F.slice(records, start + 1, end - start), ",")

    payload = btrim("body", lit("[] \t\r\n"))
    chunks = when(
        num_chunks > 1, transform(sequence(lit(0), num_chunks - 1), get_chunk)
    ).otherwise(array(payload))
    page_key = xxhash64("request_id", "cut_no")
    sorted_chunks = sort_array(collect_list(struct("request_id", "part")))["part"]
    pages = (
        parsed.select(
            _run().alias("run"),
            "request_id",
            num_chunks,
            posexplode(chunks).alias("cut_no", "part"),
        )
        .withColumn("part", nullif("part", lit("")))
        .groupBy(
            "run",
            when(num_chunks > 1, page_key)
            .otherwise(pmod(page_key, pages_per_run[col("run")]))
            .alias("page"),
        )
        .agg(concat(lit("["), array_join(sorted_chunks, ","), lit("]")).alias("value"))
    )
    pages.drop("page").write.partitionBy("run").options(**_PAGE_WRITE_OPTIONS).text(
        folder
    )
    written_pages = spark.read.schema("value string, run bigint").text(
        folder, wholetext=True
    )
    return dict(
        written_pages.groupBy("run").agg(F.sum(json_array_length("value"))).collect()
    )


def _publish(staging: Location, landing: Location, run_micros: int) -> None:
    """Publish a run's staged pages as a snapshot. Only directories are renamed, regardless of the page count."""
    name = snapshot_name(from_micros(run_micros))
    staged_dir = staging / name
    snapshot_dir = landing / name
    (staging / f"run={run_micros}").move_to(staged_dir / PAGES_FOLDER)
    if snapshot_dir.exists():
        snapshot_dir.move_to(landing / f"_superseded/{name}-{uuid.uuid4().hex}")
    staged_dir.move_to(snapshot_dir)
    log.info("Landed snapshot %s", snapshot_dir.path)


@job
def registry_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read US sites from the registry's recorded responses, with each record's source request."""
    service = RegistryService(
        countries=["US"], recorded=API_RESPONSES.read(spark, data_dir)
    )
    records = read_registry(
        spark, service, Table(spark, scratch_folder(spark, "requests"))
    )
    output_cols = ("request_id", "record_no", "run_at", "id", "uuid", "town")
    return records.select(
        *site_columns(*output_cols, connection_count=site_evse_count()), "at_cap"
    )


@job
def api_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one JSON snapshot per successful collection run, and report on every run."""
    return land_responses(
        API_RESPONSES.read(spark, data_dir), scratch_folder(spark, "landing")
    ).report
