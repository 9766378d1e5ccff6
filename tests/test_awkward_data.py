"""Test jobs against edge-case rows, empty datasets and non-default session config."""

import pytest

from plugatlas import sizing
from plugatlas.cross_checks import has_cross_check
from plugatlas.jobs import discover_jobs
from plugatlas.operators import edits, proximity, skew
from plugatlas.plans.spatial import double_listings
from plugatlas.sources.landing import NoSnapshotError
from tests.awkward_data import write_empty_datasets
from tests.support import assert_matches_sql, settings

EXACT_JOBS = [name for name in discover_jobs() if has_cross_check(name)]
LOADING_JOBS = ["bronze_unknown_fields", "landing_to_bronze", "warehouse_refresh"]
SIZE_DEPENDENT_JOBS = [
    "charger_connector",
    "charging_hubs",
    "competitors_nearby",
    "connector_id_audit",
    "duplicate_site_groups",
    "fast_corridor_hops",
    "key_metrics",
    "similar_address_pairs",
    "site_upsert",
    "stream_capacity_drops",
    "stream_updates_to_connectors",
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_datasets(data_dir)
    return str(data_dir)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(discover_jobs()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_data_code_paths(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(edits, "MAX_LISTED_SITES", 0)
    monkeypatch.setattr(proximity, "LEAF_POINTS", 2)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(double_listings, "SITES_PER_SLICE", 2)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.ansi.enabled": False},
    ):
        assert_matches_sql(discover_jobs()[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", LOADING_JOBS)
def test_loading_job_raises_on_empty_landing_area(spark, empty_dir, name):
    with pytest.raises(NoSnapshotError):
        discover_jobs()[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in LOADING_JOBS]
)
def test_job_handles_empty_datasets(spark, empty_dir, name):
    result_df = discover_jobs()[name](spark, empty_dir)
    if has_cross_check(name):
        assert_matches_sql(result_df, name, empty_dir)
    else:
        assert len(result_df.collect()) == (1 if name == "approx_key_metrics" else 0)
