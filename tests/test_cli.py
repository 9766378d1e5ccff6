import logging

import pytest

from plugatlas import cli
from plugatlas.jobs import discover_jobs
from plugatlas.sources.datasets import API_RESPONSES, ZONES
from plugatlas.streaming.bronze_history import BronzeHistory
from plugatlas.streaming.connector_feed import ConnectorFeed
from tests.made_up import (
    add_parquet_file,
    as_json,
    make_connection,
    make_response,
    make_site,
)
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    yield
    logging.getLogger("plugatlas").setLevel(logging.NOTSET)


def run(command: str, *extra_args: str) -> int:
    return cli.main([*command.split(), *extra_args])


def test_jobs_lists_every_job_with_description(capsys):
    run("jobs")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_job_output(spark, awkward_dir, tmp_path):
    assert run(f"run capacity_rollup --data {awkward_dir} --output {tmp_path}/out") == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "capacity_rollup", awkward_dir
    )


def test_end_to_end_from_api_ingestion_to_sql_query(
    spark, awkward_dir, tmp_path, capsys
):
    add_parquet_file(
        tmp_path,
        API_RESPONSES,
        [
            make_response(
                1, as_json([make_site(1, make_connection(1, 3, 50), at=(31, -109))])
            )
        ],
    )
    source_args = (
        f"--recorded {API_RESPONSES.path(tmp_path)} --landing {tmp_path}/landing"
    )
    target_args = f"--zones {ZONES.path(awkward_dir)} --warehouse {tmp_path}/tables --database cli_test"
    assert run(f"collect {source_args}") == 0
    assert (
        run(
            f"refresh --landing {tmp_path}/landing {target_args} --ingest-time 2024-02-03T04:05:06"
        )
        == 0
    )
    query = "SELECT timezone, unix_seconds(processed) FROM charger_location"
    assert run(f"sql --warehouse {tmp_path}/tables", query) == 0
    assert {"America/Denver", "1706933106"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    assert (
        run(f"stream-files --landing {tmp_path}/landing --folder {tmp_path}/history")
        == 0
    )
    assert BronzeHistory(spark, tmp_path / "history").result().count() == 1

    add_parquet_file(
        tmp_path, API_RESPONSES, [make_response(2, None, day=1, status=500)]
    )
    assert run(f"workflow {source_args} {target_args}") == 1
    assert spark.table("cli_test.charger_master_info").count() == 3


def test_stream_edits_writes_tables_to_given_directory(spark, awkward_dir, tmp_path):
    assert run(f"stream-edits connectors --data {awkward_dir} --folder {tmp_path}") == 0
    stored_df = ConnectorFeed(spark, ZONES.read(spark, awkward_dir), tmp_path).result()
    assert_matches_sql(stored_df, "stream_updates_to_connectors", awkward_dir)


def test_collect_returns_incomplete_exit_code_at_result_limit(tmp_path):
    add_parquet_file(tmp_path, API_RESPONSES, [make_response(1, "[{}]", cap=1)])
    assert (
        run(
            f"collect --recorded {API_RESPONSES.path(tmp_path)} --landing {tmp_path}/landing"
        )
        == cli.EXIT_INCOMPLETE
    )


def test_run_sets_processed_timestamp_from_ingest_time(spark, awkward_dir, tmp_path):
    run(
        f"run charger_location --data {awkward_dir} --output {tmp_path}/out --ingest-time 2024-02-03T04:05:06"
    )
    timestamps_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .selectExpr("unix_seconds(processed)")
        .distinct()
    )
    assert [timestamp for (timestamp,) in timestamps_df.collect()] == [1706933106]
