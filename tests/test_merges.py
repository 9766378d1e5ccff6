"""Tests that merged tables match a full rebuild regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql.functions import col, year

from plugatlas.functions.times import timestamp_literal, to_utc_date
from plugatlas.operators.edits import SiteStates
from plugatlas.plans.history.backfill import backfill_metrics
from plugatlas.plans.history.versions import SiteVersions
from plugatlas.plans.merges.connection_table import ConnectionTable
from plugatlas.plans.merges.site_table import SiteTable, split_by_arrival_time
from plugatlas.plans.merges.state_counts import DailyStateCounts
from plugatlas.sources.datasets import HISTORY, SNAPSHOT, UPDATES
from tests.made_up import make_connection, edit, make_dataframe, month, make_site
from tests.support import assert_matches_sql, rows


def test_site_merge_is_order_independent_and_idempotent(spark, awkward_dir, warehouse):
    site_table = SiteTable(warehouse.table("sites"))
    site_table.start(SNAPSHOT.read(spark, awkward_dir))
    first_df, second_df, third_df = split_by_arrival_time(
        UPDATES.read(spark, awkward_dir), 3
    )
    for batch_df in (third_df, first_df, second_df, first_df):
        site_table.merge(batch_df)
    assert_matches_sql(site_table.read(), "site_upsert", awkward_dir)


def test_connections_are_inserted_updated_and_deleted_exactly_once(spark, warehouse):
    connection_table = ConnectionTable(warehouse)
    sites = [
        make_site(1, make_connection(1, 1), make_connection(2)),
        make_site(2, make_connection(3)),
        make_site(3, make_connection(4)),
    ]
    connection_table.start(make_dataframe(spark, SNAPSHOT, sites))
    updates = [
        edit(1, 10, make_site(1, make_connection(1, 2), make_connection(5))),
        edit(2, 10, {"id": 2}, deleted=True),
    ]
    batch_df = make_dataframe(spark, UPDATES, updates)
    late_df = make_dataframe(
        spark, UPDATES, [edit(3, 5, make_site(2, make_connection(3)))]
    )
    changes = rows(connection_table.merge(batch_df), "connection_id", "action")
    assert changes == [(1, "update"), (2, "delete"), (3, "delete"), (5, "insert")]
    assert (
        connection_table.merge(batch_df).isEmpty()
        and connection_table.merge(late_df).isEmpty()
    )
    no_connections_df = make_dataframe(spark, UPDATES, [edit(4, 0, make_site(3))])
    assert rows(
        connection_table.merge(no_connections_df), "connection_id", "action"
    ) == [(4, "delete")]
    assert rows(
        connection_table.table.read(), "site_id", "connection_id", "quantity"
    ) == [(1, 1, 2), (1, 5, None)]


def test_daily_counts_handle_partial_days_replays_and_failure_between_writes(
    spark, awkward_dir, warehouse, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    updates_df = UPDATES.read(spark, awkward_dir)
    received_date = to_utc_date(col("received_at"))
    counts = DailyStateCounts(warehouse)
    counts.start(SNAPSHOT.read(spark, awkward_dir))
    counts.extend(
        updates_df.filter(
            (received_date < "2024-01-02")
            | (received_date == "2024-01-02") & (col("update_id") < 150)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SiteStates, "apply", raise_interrupted)
        counts.extend(updates_df.filter(received_date <= "2024-01-03"))
    for batch_df in (
        updates_df.filter(received_date <= "2024-01-03"),
        updates_df,
        updates_df,
        updates_df.filter(received_date == "2024-01-01"),
    ):
        counts.extend(batch_df)
    assert_matches_sql(counts.read(), "state_counts_incremental", awkward_dir)


def test_versions_are_merged_snapshot_by_snapshot(spark, awkward_dir, warehouse):
    def read_snapshot(month_number):
        return HISTORY.read(spark, awkward_dir).filter(
            col("snapshot_at") == timestamp_literal(month(month_number))
        )

    versions = SiteVersions(warehouse.table("versions"))
    versions.rebuild(read_snapshot(7))
    for month_number in (8, 9, 9, 10, 8, 11, 12):
        versions.merge(read_snapshot(month_number), month(month_number))
    assert_matches_sql(versions.table.read(), "site_version_history", awkward_dir)
    with pytest.raises(ValueError, match="older than the table"):
        versions.merge(read_snapshot(7), month(6))


def test_backfill_overwrites_only_reprocessed_snapshot_metrics(spark, warehouse):
    def make_history_df(*monthly_quantities):
        return make_dataframe(
            spark,
            HISTORY,
            [
                make_site(
                    1, make_connection(1, quantity), snapshot_at=month(month_number)
                )
                for month_number, quantity in monthly_quantities
            ],
        )

    table = warehouse.table("metrics")
    backfill_metrics(make_history_df((1, 10), (2, 20)), table)
    backfill_metrics(make_history_df((2, 21)), table)
    assert rows(table.read(), "connectors") == [(10,), (21,)]


def test_reinitialised_connection_table_reapplies_updates(spark, warehouse):
    connection_table = ConnectionTable(warehouse)
    for _ in range(2):
        connection_table.start(
            make_dataframe(spark, SNAPSHOT, [make_site(1, make_connection(1, 1))])
        )
        connection_table.merge(
            make_dataframe(
                spark, UPDATES, [edit(1, 10, make_site(1, make_connection(1, 5)))]
            )
        )
        assert rows(connection_table.table.read(), "quantity") == [(5,)]


def test_daily_counts_accept_any_date_and_reject_late_updates_for_closed_days(
    spark, warehouse
):
    distant_past_minutes = -150 * 365 * 24 * 60
    minutes_per_day = 24 * 60
    counts = DailyStateCounts(warehouse)
    counts.start(make_dataframe(spark, SNAPSHOT, [make_site(1, make_connection(1, 1))]))
    counts.extend(
        make_dataframe(
            spark,
            UPDATES,
            [
                edit(1, distant_past_minutes, make_site(2, make_connection(2, 2))),
                edit(2, minutes_per_day, make_site(1)),
            ],
        )
    )
    with pytest.raises(ValueError, match="1 new edits"):
        counts.extend(
            make_dataframe(
                spark, UPDATES, [edit(3, 0, make_site(3, make_connection(3)))]
            )
        )
    assert rows(counts.read().select(year("as_of_date"), "connectors")) == [
        (1874, 3),
        (2024, 2),
    ]
