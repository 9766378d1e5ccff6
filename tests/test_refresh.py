from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import assert_true, col, unix_seconds

from plugatlas.plans.medallion.bronze import BRONZE_TABLE
from plugatlas.plans.medallion.refresh import (
    TABLE_ID_COLUMNS,
    WarehouseRefresh,
    register_tables,
)
from plugatlas.plans.medallion.silver import (
    CONNECTOR,
    EVSE,
    LOCATION,
    SILVER_STAGES,
    build_evses,
)
from plugatlas.plans.medallion.workflow import run_workflow
from plugatlas.sources.datasets import API_RESPONSES, LANDING_FILES, ZONES
from plugatlas.sources.registry import RegistryService
from plugatlas.storage.warehouse import Warehouse
from tests.made_up import (
    NEW_YEAR,
    as_json,
    box,
    make_connection,
    make_dataframe,
    landed,
    make_response,
    make_site,
    make_zone,
)
from tests.support import rows


def make_snapshot_json(num_sites: int) -> str:
    return as_json(
        make_site(site_id, make_connection(site_id, 2), at=(1, 1))
        for site_id in range(num_sites)
    )


def make_landing_df(spark, num_sites: int):
    return make_dataframe(
        spark,
        LANDING_FILES,
        [landed("a/1.json", make_snapshot_json(num_sites), minute=num_sites)],
    )


def get_table_attempts(warehouse) -> list[int | None]:
    return [warehouse.table(name).labels().get("attempt") for name in TABLE_ID_COLUMNS]


@pytest.fixture
def refresh(spark, warehouse) -> WarehouseRefresh:
    return WarehouseRefresh(
        warehouse,
        make_dataframe(spark, ZONES, [make_zone("Etc/UTC", box(0, 0, 2, 2))]),
        NEW_YEAR,
    )


def test_failed_refresh_publishes_nothing_and_can_be_resumed(
    spark, warehouse, refresh, monkeypatch
):
    def fail_while_writing(bronze_df, locations_df):
        return build_evses(bronze_df, locations_df).filter(
            assert_true(col("evse_id") < 2, "lost").isNull()
        )

    refresh.from_landing(make_landing_df(spark, 1))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setitem(SILVER_STAGES, EVSE, fail_while_writing)
        refresh.from_landing(make_landing_df(spark, 3))

    new_session_warehouse = Warehouse(spark.newSession(), warehouse.folder)
    register_tables(new_session_warehouse)
    for reader in (warehouse, new_session_warehouse):
        assert [
            reader.read(name).count()
            for name in (*TABLE_ID_COLUMNS, "charger_master_info")
        ] == [1, 1, 1, 2, 2]

    resumed_refresh = replace(
        refresh, resume=True, ingest_time=NEW_YEAR + timedelta(days=1)
    )
    assert resumed_refresh.from_landing(make_landing_df(spark, 3)) == {
        BRONZE_TABLE: 3,
        LOCATION: 3,
        EVSE: 3,
        CONNECTOR: 6,
    }
    assert get_table_attempts(warehouse) == [1, 1, 2, 2]
    assert rows(
        warehouse.read(CONNECTOR).select(unix_seconds("processed")).distinct()
    ) == [(NEW_YEAR.timestamp(),)]
    assert rows(warehouse.read("key_metrics"), "total_charging_stations") == [(3,)]


def test_resume_with_different_input_rebuilds_all_tables(spark, warehouse, refresh):
    assert replace(refresh, stop_after=BRONZE_TABLE).from_landing(
        make_landing_df(spark, 1)
    ) == {BRONZE_TABLE: 1}
    assert (
        replace(refresh, resume=True).from_landing(make_landing_df(spark, 2))[
            BRONZE_TABLE
        ]
        == 2
    )
    assert get_table_attempts(warehouse) == [1, 1, 1, 1]


def test_resume_does_not_reuse_tables_from_earlier_load_of_same_input(
    spark, warehouse, refresh
):
    landing_df = make_landing_df(spark, 1)
    refresh.from_landing(landing_df)
    replace(refresh, stop_after=LOCATION).from_landing(landing_df)
    replace(refresh, resume=True).from_landing(landing_df)
    assert get_table_attempts(warehouse) == [1, 1, 2, 2]


def test_workflow_logs_fallback_when_latest_run_fails(spark, tmp_path, refresh, caplog):
    responses = [
        make_response(1, make_snapshot_json(1)),
        make_response(2, make_snapshot_json(2), day=1),
        make_response(3, "", day=2, status=503),
    ]
    service = RegistryService(recorded=make_dataframe(spark, API_RESPONSES, responses))
    collection, row_counts = run_workflow(service, str(tmp_path / "landing"), refresh)
    assert (row_counts[BRONZE_TABLE], collection.is_fresh) == (2, False)
    assert "loading the older run of 2024-01-02" in caplog.text


def test_workflow_skips_refresh_when_no_run_lands(spark, tmp_path, warehouse, refresh):
    (tmp_path / "older.json").write_text(make_snapshot_json(1))
    service = RegistryService(
        recorded=make_dataframe(
            spark, API_RESPONSES, [make_response(1, None, status=None)]
        )
    )
    collection, row_counts = run_workflow(service, str(tmp_path), refresh)
    assert (row_counts, collection.is_fresh, get_table_attempts(warehouse)) == (
        {},
        False,
        4 * [None],
    )
