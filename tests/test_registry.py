"""Tests for the registry API client and response landing, using a fake URL and API key."""

import io
import json
import logging
import urllib.error
import urllib.parse
import urllib.request

import pytest
from pyspark.sql.functions import spark_partition_id

from plugatlas.operators import documents
from plugatlas.plans.medallion import collection
from plugatlas.plans.medallion.collection import land_responses
from plugatlas.schemas import SITE_RECORD
from plugatlas.sources.datasets import API_RESPONSES
from plugatlas.sources.landing import is_json_file, read_landing, snapshot_folder
from plugatlas.sources.registry import RegistryService, http_get, read_registry
from plugatlas.storage.files import Location
from plugatlas.storage.tables import Table
from tests.made_up import make_dataframe, make_response
from tests.support import rows

URL = "https://registry.invalid/sites"
API_KEY = "made-up-key"


def answer_like_the_service(url, headers):
    params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
    if headers != {"X-API-Key": API_KEY} or params["countrycode"] == "MX":
        return 403, "key refused"
    count = int(params["maxresults"]) if params["countrycode"] == "US" else 1
    return 200, json.dumps(
        [{"ID": site_id, "UUID": params["countrycode"]} for site_id in range(count)]
    )


def pages(snapshot_dir) -> list:
    return sorted(snapshot_dir.glob("pages.json/part-*"))


def read_landed_records(snapshot_dir) -> list[dict]:
    return [
        record
        for page in pages(snapshot_dir)
        for record in json.loads(page.read_text())
    ]


def test_live_requests_log_failures_and_result_caps_without_leaking_api_key(
    spark, tmp_path, caplog
):
    service = RegistryService(
        URL,
        API_KEY,
        ["US", "CA", "MX"],
        max_results=2,
        transport=answer_like_the_service,
    )
    request_log = Table(spark, tmp_path / "requests")
    with caplog.at_level(logging.INFO, "plugatlas"):
        records_df = read_registry(spark, service, request_log)
    assert rows(records_df, "uuid", "id", "at_cap") == [
        ("CA", 0, False),
        ("US", 0, True),
        ("US", 1, True),
    ]
    assert (
        records_df.select(*SITE_RECORD.names).schema.simpleString()
        == SITE_RECORD.simpleString()
    )
    assert rows(request_log.read().filter("failed"), "country_code", "status_code") == [
        ("MX", 403)
    ]
    assert "status 403" in caplog.text and "result cap" in caplog.text
    assert API_KEY not in caplog.text + repr(service) + service.request_url("US")


def test_default_request_url():
    assert (
        RegistryService(URL).request_url("US")
        == f"{URL}?output=json&countrycode=US&maxresults=90000"
    )


def test_live_service_requires_url(spark):
    with pytest.raises(ValueError, match="address"):
        RegistryService().responses(spark)


def test_api_key_is_sent_in_unredirected_header(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (list(request.unredirected_hdrs.values()), request.headers) == (
            [API_KEY],
            {},
        )
        return urllib.request.addinfourl(io.BytesIO('["é"]'.encode()), {}, URL, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get(URL, {"X-API-Key": API_KEY}) == (200, '["é"]')


@pytest.mark.parametrize(
    ("error", "status"),
    [(urllib.error.HTTPError(URL, 429, "", {}, None), 429), (TimeoutError(), None)],
)
def test_failed_request_returns_status_without_body(monkeypatch, error, status):
    def failing_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get(URL, {}) == (status, None)


def test_landing_skips_incomplete_runs_and_preserves_all_fields(spark, tmp_path):
    source_records = [
        {"ID": site_id, "Empty": None, "New": {"Tags": ["]", 50.0]}}
        for site_id in range(12)
    ]
    valid_responses = [
        make_response(i, json.dumps([record, record], indent=1))
        for i, record in enumerate(source_records)
    ]
    edge_case_responses = [
        make_response(20, " [ ] "),
        make_response(21, "[{}]", day=1),
        make_response(22, "[{", day=1),
        make_response(23, "[]", day=2),
    ]
    result = land_responses(
        make_dataframe(spark, API_RESPONSES, valid_responses + edge_case_responses),
        str(tmp_path),
        page_bytes=400,
    )
    assert rows(
        result.report, "snapshot_name", "failed_requests", "records_landed"
    ) == [
        ("2024-01-01T00_00_00Z", 0, 24),
        ("2024-01-02T00_00_00Z", 1, 0),
        ("2024-01-03T00_00_00Z", 0, 0),
    ]
    first_run_dir, third_run_dir = sorted(tmp_path.glob("2024*"))
    assert (
        sorted(read_landed_records(first_run_dir), key=lambda record: record["ID"])[::2]
        == source_records
    )
    assert len(pages(first_run_dir)) > 1
    assert [page.read_text().strip() for page in pages(third_run_dir)] == ["[]"]


def test_landing_rerun_overwrites_only_matching_snapshot(spark, tmp_path):
    initial_responses = [
        make_response(1, '[{"ID":1}]'),
        make_response(2, '[{"ID":2}]', 1),
    ]
    land_responses(
        make_dataframe(spark, API_RESPONSES, initial_responses), str(tmp_path)
    )
    land_responses(
        make_dataframe(spark, API_RESPONSES, [make_response(2, '[{"ID":3}]', 1)]),
        str(tmp_path),
    )
    assert rows(
        read_landing(spark, tmp_path).select(
            snapshot_folder(), is_json_file(), "file_text"
        )
    ) == [
        ("2024-01-01T00_00_00Z", True, '[{"ID":1}]\n'),
        ("2024-01-02T00_00_00Z", True, '[{"ID":3}]\n'),
    ]


def test_pages_are_published_in_two_renames_and_readable_as_plain_json(
    spark, tmp_path, monkeypatch
):
    renamed_paths = []
    original_move_to = Location.move_to

    def spy_move_to(source, target):
        renamed_paths.append(source.path)
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", spy_move_to)
    body = json.dumps([{"ID": site_id} for site_id in range(100)])
    land_responses(
        make_dataframe(spark, API_RESPONSES, [make_response(1, body)]),
        str(tmp_path),
        page_bytes=40,
    )
    [snapshot_dir] = tmp_path.glob("2024*")
    assert (
        len(pages(snapshot_dir)) > 20
        and sum("/_staging/" in path for path in renamed_paths) == 2
    )
    assert rows(spark.read.json(f"{snapshot_dir}/*.json", multiLine=True)) == [
        (site_id,) for site_id in range(100)
    ]


def test_interrupted_run_leaves_no_readable_files(spark, tmp_path, monkeypatch):
    def interrupt_publish(*_):
        raise InterruptedError

    monkeypatch.setattr(collection, "_publish", interrupt_publish)
    with pytest.raises(InterruptedError):
        land_responses(
            make_dataframe(spark, API_RESPONSES, [make_response(1, "[{}]")]),
            str(tmp_path),
        )
    assert read_landing(spark, tmp_path).count() == 0


def test_large_response_is_split_into_pages_and_parsed_in_parallel(spark, tmp_path):
    source_records = [
        {"ID": site_id, "Empty": None, "New": ["]", 0.5]} for site_id in range(90_000)
    ]
    responses_df = make_dataframe(
        spark,
        API_RESPONSES,
        [make_response(1, json.dumps(source_records), cap=len(source_records))],
    )
    result = land_responses(responses_df, str(tmp_path / "landing"), page_bytes=1 << 20)
    [snapshot_dir] = tmp_path.glob("landing/2024*")
    assert (
        sorted(read_landed_records(snapshot_dir), key=lambda record: record["ID"])
        == source_records
    )
    assert max(page.stat().st_size for page in pages(snapshot_dir)) <= 1 << 20
    assert result.is_fresh and not result.is_complete

    records_df = read_registry(
        spark,
        RegistryService(recorded=responses_df),
        Table(spark, tmp_path / "requests"),
    )
    assert (
        max(size for _, size in rows(records_df.groupBy(spark_partition_id()).count()))
        < documents.RECORDS_PER_TASK
    )
