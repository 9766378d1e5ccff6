"""Tests that each stream matches the full-feed result despite out-of-order batches, restarts and a crash."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plugatlas.session import SETTINGS
from plugatlas.sources.datasets import LANDING_FILES, SNAPSHOT, UPDATES, ZONES
from plugatlas.storage.tables import Table
from plugatlas.streaming.bronze_history import BronzeHistory, select_lineage_and_ids
from plugatlas.streaming.capacity_drops import CapacityDrops
from plugatlas.streaming.connector_feed import ConnectorFeed
from plugatlas.streaming.edit_sessions import EditSessions
from plugatlas.streaming.hourly_activity import HourlyActivity
from plugatlas.streaming.latest_sites import LatestSites
from plugatlas.streaming.power_distribution import LivePowerDistribution
from plugatlas.streaming.repeats import deduplicate_stream
from tests.made_up import (
    add_parquet_file,
    make_connection,
    edit,
    make_dataframe,
    landed,
    make_site,
)
from tests.support import assert_matches_sql, rows, settings

STREAMS = {
    "stream_landing_to_bronze": (BronzeHistory, LANDING_FILES, []),
    "stream_updates_to_connectors": (ConnectorFeed, UPDATES, [ZONES]),
    "stream_site_latest": (LatestSites, UPDATES, []),
    "stream_hourly_activity": (HourlyActivity, UPDATES, []),
    "stream_edit_sessions": (EditSessions, UPDATES, []),
    "stream_capacity_drops": (CapacityDrops, UPDATES, [SNAPSHOT]),
    "stream_power_distribution": (LivePowerDistribution, UPDATES, [SNAPSHOT]),
}
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name
):
    stream_cls, source, static_datasets = STREAMS[name]
    records = pq.read_table(source.path(awkward_dir)).to_pylist()
    random.Random(name).shuffle(records)

    def run_stream():
        stream = stream_cls(
            spark,
            *(dataset.read(spark, awkward_dir) for dataset in static_datasets),
            folder=tmp_path / "stream",
        )
        with settings(
            spark,
            {
                STATE_STORE_SETTING: SETTINGS[STATE_STORE_SETTING],
                "spark.sql.shuffle.partitions": 2,
            },
        ):
            return stream.catch_up(source.stream(spark, str(tmp_path), batch_bytes=1))

    for batch_index in range(2):
        add_parquet_file(tmp_path, source, records[batch_index::3])
    run_stream()
    # Simulate a crash after the last batch is written to the sink but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "stream/checkpoint/commits" / commit_file).unlink()
    add_parquet_file(tmp_path, source, records[2::3])
    assert_matches_sql(
        (
            select_lineage_and_ids(run_stream())
            if stream_cls is BronzeHistory
            else run_stream()
        ),
        name,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("name", "second_table"),
    [("stream_power_distribution", "sites"), ("stream_capacity_drops", "alerts")],
)
def test_stream_recovers_from_crash_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch, name, second_table
):
    original_merge = Table.merge

    def merge_or_crash(table, *args, **kwargs):
        if table.path.endswith(second_table):
            raise InterruptedError
        return original_merge(table, *args, **kwargs)

    stream = STREAMS[name][0](spark, SNAPSHOT.read(spark, awkward_dir), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Table, "merge", merge_or_crash)
        stream.catch_up(UPDATES.stream(spark, awkward_dir))
    assert_matches_sql(
        stream.catch_up(UPDATES.stream(spark, awkward_dir)), name, awkward_dir
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    add_parquet_file(
        tmp_path, UPDATES, [*30_000 * [edit(1, 0, {"id": 1})], edit(2, 0, {"id": 1})]
    )
    deduplicated_df = deduplicate_stream(
        UPDATES.stream(spark, str(tmp_path)).select("update_id"), "update_id"
    )
    writer = (
        deduplicated_df.writeStream.format("memory")
        .queryName("firsts")
        .option("checkpointLocation", f"{tmp_path}/state")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert rows(spark.table("firsts")) == [(1,), (2,)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_late_edit_merges_two_sessions(spark, tmp_path):
    stream = EditSessions(spark, tmp_path / "stream")
    add_parquet_file(
        tmp_path,
        UPDATES,
        [
            edit(1, 0, make_site(1)),
            edit(2, 60, make_site(1)),
            edit(3, 91, make_site(1)),
        ],
    )
    assert stream.catch_up(UPDATES.stream(spark, str(tmp_path))).count() == 3
    add_parquet_file(tmp_path, UPDATES, [edit(9, 30, make_site(1), delay_minutes=5000)])
    sessions_df = stream.catch_up(UPDATES.stream(spark, str(tmp_path)))
    assert rows(sessions_df, "last_update_id", "updates") == [(2, 3), (3, 1)]


def test_late_edit_supersedes_existing_alert(spark, tmp_path):
    stream = CapacityDrops(
        spark,
        make_dataframe(spark, SNAPSHOT, [make_site(1, make_connection(1, 5))]),
        tmp_path / "stream",
    )
    columns = ("update_id", "connectors_before", "connectors_after")
    add_parquet_file(
        tmp_path, UPDATES, [edit(2, 20, make_site(1, make_connection(1, 3)))]
    )
    assert rows(stream.catch_up(UPDATES.stream(spark, str(tmp_path))), *columns) == [
        (2, 5, 3)
    ]
    add_parquet_file(
        tmp_path,
        UPDATES,
        [edit(1, 10, make_site(1, make_connection(1, 2)), delay_minutes=5000)],
    )
    assert rows(stream.catch_up(UPDATES.stream(spark, str(tmp_path))), *columns) == [
        (1, 5, 2)
    ]


def test_malformed_files_are_quarantined_on_ingestion(spark, tmp_path):
    # The truncated JSON is synthetic test data.
    add_parquet_file(
        tmp_path,
        LANDING_FILES,
        [landed("a/1.json", "[{"), landed("a/2.txt", "[{"), landed("a/3.json", "[]")],
    )
    stream = BronzeHistory(spark, tmp_path / "stream")
    assert stream.catch_up(LANDING_FILES.stream(spark, str(tmp_path))).isEmpty()
    assert rows(stream.quarantine()) == [("a/1.json", "malformed", "[{")]
