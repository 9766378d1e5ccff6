"""Tests for the Spark query plan optimisations that the jobs rely on."""

import re

import pytest

from plugatlas.jobs import discover_jobs
from tests.support import physical_plan, settings


@pytest.mark.parametrize(
    ("name", "schema"),
    [
        ("approx_frequent_towns", "addressinfo:struct<town:string>"),
        (
            "site_timezone",
            "id:bigint,addressinfo:struct<latitude:double,longitude:double>",
        ),
        (
            "connector_id_audit",
            "id:bigint,connections:array<struct<id:bigint,quantity:bigint>>",
        ),
    ],
)
def test_scan_prunes_unused_nested_fields(spark, sample_dir, name, schema):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(discover_jobs()[name](spark, sample_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {schema}


@pytest.mark.parametrize("name", ["site_review_sample", "top_operators_by_state"])
def test_top_n_uses_partial_window_group_limit(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(discover_jobs()[name](spark, sample_dir)),
    )
