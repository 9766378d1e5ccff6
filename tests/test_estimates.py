"""Tests that compare sketch-based estimates and samples with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, desc, struct, when

from plugatlas.plans.estimates import sketches
from plugatlas.plans.estimates.sampling import sample_per_operator
from plugatlas.sources.datasets import SNAPSHOT
from tests.support import query, rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_distinct_station_and_operator_counts(spark, data_dir):
    sql = """SELECT grouping(country_code) = 1, country_code, count(DISTINCT id), count(DISTINCT "operator")
             FROM result GROUP BY ROLLUP (country_code)"""
    exact = {
        (is_total, country): counts
        for is_total, country, *counts in map(
            dict.values, query(data_dir, "plugs", sql)
        )
    }
    estimates = rows(sketches.approx_key_metrics(spark, data_dir))
    assert len(estimates) == len(exact)
    for is_total, country, *counts in estimates:
        assert counts == pytest.approx(exact[is_total, country], rel=0.03)
    snapshot_df = SNAPSHOT.read(spark, data_dir)
    assert (
        rows(
            sketches.estimate_key_metrics(snapshot_df.union(snapshot_df).repartition(3))
        )
        == estimates
    )


def test_approx_capacity_quantiles_are_within_rank_error(spark, data_dir):
    capacities = defaultdict(list)
    sql = "SELECT id, state, sum(power_kw) AS kw FROM result GROUP BY ALL HAVING kw NOT NULL"
    for site in query(data_dir, "plugs", sql):
        capacities[site["state"]].append(site["kw"])
    estimates = rows(sketches.approx_site_capacity_quantiles(spark, data_dir))
    assert {state: count for state, count, *_ in estimates} == {
        state: len(kw) for state, kw in capacities.items()
    }
    for state, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(
            capacities[state]
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(kw < quantile for kw in capacities[state])
                <= (probability + 0.005) * count + 1
            )
            assert (
                sum(kw <= quantile for kw in capacities[state])
                >= (probability - 0.005) * count
            )


def test_approx_frequent_towns_are_within_error_bounds(spark, data_dir):
    sql = "SELECT addressinfo.town AS town, count(*) FROM poi_snapshot WHERE town NOT NULL GROUP BY 1"
    exact = dict(map(dict.values, run_sql(data_dir, sql).to_pylist()))
    total = sum(exact.values())
    estimates = rows(sketches.approx_frequent_towns(spark, data_dir))
    assert {town for town, count in exact.items() if count >= 0.005 * total} <= {
        town for town, *_ in estimates
    }
    for town, listings, total_listings in estimates:
        assert (
            total_listings == total
            and exact[town] >= 0.004 * total
            and abs(listings - exact[town]) <= 0.001 * total
        )


def test_finds_frequent_town_when_cardinality_exceeds_sketch_capacity(spark):
    town = when(col("id") % 200 == 0, "Alton").otherwise(col("id").cast("string"))
    records_df = spark.range(400_000).select(
        struct(town.alias("town")).alias("addressinfo")
    )
    assert rows(sketches.estimate_frequent_towns(records_df)) == [
        ("Alton", pytest.approx(2000, abs=400), 400_000)
    ]


def test_approx_site_and_connection_counts_for_every_snapshot_range(spark, data_dir):
    sql = """SELECT count(DISTINCT seen.snapshot_at), count(DISTINCT id), count(DISTINCT item.id)
             FROM result a JOIN result b ON a.snapshot_at <= b.snapshot_at
             JOIN (SELECT snapshot_at, id, unnest(list_append(connections, NULL)) AS item FROM poi_history) seen
               ON seen.snapshot_at BETWEEN a.snapshot_at AND b.snapshot_at
             GROUP BY a.snapshot_at, b.snapshot_at ORDER BY a.snapshot_at, b.snapshot_at"""
    estimates = rows(sketches.approx_sites_over_snapshots(spark, data_dir))
    for estimate, exact in zip(
        estimates, query(data_dir, "calendar", sql), strict=True
    ):
        assert estimate[2:] == pytest.approx(tuple(exact.values()), rel=0.02)


def test_stratified_sample_is_uniform_and_deterministic(spark, data_dir):
    operator_rows = query(
        data_dir,
        "sites",
        "SELECT operatorid, list(id ORDER BY id) FROM result GROUP BY ALL",
    )
    sites_by_operator = dict(map(dict.values, operator_rows))
    snapshot_df = SNAPSHOT.read(spark, data_dir)
    sample = rows(sample_per_operator(snapshot_df))
    assert sample == rows(sample_per_operator(snapshot_df.orderBy(desc("uuid"))))
    expected_draws = {
        (key, i + 1)
        for key, ids in sites_by_operator.items()
        for i in range(min(len(ids), 10))
    }
    assert {row[:2] for row in sample} == expected_draws
    assert len({row[2] for row in sample}) == len(sample)
    assert all(
        (size, weight) == (len(sites_by_operator[key]), size / min(size, 10))
        for key, _, _, size, weight in sample
    )
    ranks = [
        (sites_by_operator[key].index(site_id) + 0.5) / size
        for key, _, site_id, size, _ in sample
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))
