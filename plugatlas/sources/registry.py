"""Registry API client that makes live requests or replays recorded responses."""

import http.client
import logging
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    unix_micros,
    when,
)

from plugatlas import schemas
from plugatlas.functions.times import from_micros, timestamp_literal, utc_now_truncated
from plugatlas.operators.documents import (
    LOADABLE_STATUSES,
    max_records_per_document,
    explode_site_records,
    validate_documents,
)
from plugatlas.sizing import ensure_parallelism
from plugatlas.storage.scratch import materialize, materialize_with_metrics
from plugatlas.storage.tables import Table

log = logging.getLogger(__name__)

# Authentication header and default result limit per request.
API_KEY_HEADER = "X-API-Key"
DEFAULT_MAX_RESULTS = 90_000

Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]


def http_get(
    url: str, headers: Mapping[str, str], timeout: float = 600
) -> tuple[int | None, str | None]:
    """Send a GET request and return its status code and body.

    The status is None if no complete response was received. TLS certificates are verified.
    """
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Avoid leaking the API key to another host on a redirect.
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class RegistryService:
    """Connection settings and request parameters for the registry API.

    If set, ``recorded`` responses are replayed instead of calling the live API. Each keeps the result limit
    of its original request. All of them are replayed when ``countries`` is None.
    """

    url: str | None = None
    api_key: str | None = field(default=None, repr=False)
    countries: Sequence[str] | None = ("US",)
    max_results: int = DEFAULT_MAX_RESULTS
    recorded: DataFrame | None = None
    transport: Transport = http_get

    def request_url(self, country: str) -> str:
        query = {
            "output": "json",
            "countrycode": country,
            "maxresults": self.max_results,
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(query)}"

    def responses(
        self, spark: SparkSession, run_at: datetime | None = None
    ) -> DataFrame:
        """Return one row per request. Live responses are fetched eagerly, one task per country, and checkpointed."""
        if self.recorded is not None:
            if self.countries is None:
                return self.recorded
            return self.recorded.filter(col("country_code").isin(*self.countries))
        if not self.url or not self.countries:
            raise ValueError(
                "The live service needs an address and at least one country"
            )
        countries = list(self.countries)
        transport = self.transport
        urls = [self.request_url(country) for country in countries]
        headers = {API_KEY_HEADER: self.api_key} if self.api_key else {}
        response_schema = pa.schema(
            {"request_id": pa.int64(), "status_code": pa.int32(), "body": pa.string()}
        )

        def fetch_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for request_id in batch["id"].to_pylist():
                    status, body = transport(urls[request_id], headers)
                    yield pa.record_batch(
                        [[request_id], [status], [body]], schema=response_schema
                    )

        requests_df = spark.range(len(urls), numPartitions=len(urls))
        responses_df = requests_df.mapInArrow(
            fetch_responses, "request_id bigint, status_code int, body string"
        )
        request_columns = {
            "run_at": timestamp_literal(run_at or utc_now_truncated()),
            "country_code": lit(countries)[col("request_id")],
            "max_results": lit(self.max_results),
        }
        return materialize(
            responses_df.withColumns(request_columns).select(
                *schemas.API_RESPONSE.names
            )
        )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with its parsed ``records`` and add the ``failed`` and ``at_cap`` flags.

    HTTP 200 does not guarantee success: the API also returns it with truncated bodies and error objects.
    """
    is_http_ok = col("status_code").eqNullSafe(200)
    parsed_df = validate_documents(
        ensure_parallelism(responses_df), when(is_http_ok, col("body"))
    )
    outcome_columns = {
        "verdict": when(is_http_ok, col("verdict")).otherwise("not_served"),
        "failed": ~col("verdict").isin(*LOADABLE_STATUSES),
        "record_count": array_size("records"),
        "at_cap": coalesce(array_size("records") >= col("max_results"), lit(False)),
        "body_bytes": octet_length("body"),
    }
    return parsed_df.withColumns(outcome_columns).drop("body")


def log_request_outcomes(parsed_df: DataFrame, request_log: Table) -> DataFrame:
    """Write every outcome to the request log and warn about failed requests and possibly truncated results."""
    request_log.replace(parsed_df.drop("records"))
    requests_df = request_log.read()
    issue_counts_df = (
        requests_df.filter(col("failed") | col("at_cap"))
        .groupBy(unix_micros("run_at").alias("run"), "failed", "status_code", "verdict")
        .count()
    )
    for run_micros, failed, status, verdict, count in sorted(
        issue_counts_df.collect(), key=lambda row: row["run"]
    ):
        reason = (
            f"failed with status {status} ({verdict})"
            if failed
            else "reached the result cap"
        )
        log.warning(
            "Run of %s: %d requests %s; see %s",
            from_micros(run_micros),
            count,
            reason,
            request_log.path,
        )
    return requests_df


def read_registry(
    spark: SparkSession, service: RegistryService, request_log: Table
) -> DataFrame:
    """Return the site records from successful API responses, each with its request metadata."""
    parsed_df, metrics = materialize_with_metrics(
        parse_responses(service.responses(spark)), largest=max_records_per_document()
    )
    log_request_outcomes(parsed_df, request_log)
    return explode_site_records(
        parsed_df, "request_id", "run_at", "at_cap", largest=metrics["largest"]
    )
