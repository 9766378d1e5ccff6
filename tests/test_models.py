"""Tests for model accuracy on held-out rows, input dependencies and data leakage."""

import random

import numpy as np
import pytest

from plugatlas.plans.models import current_type, forecast, power, regions, state
from plugatlas.plans.models.learning import is_training_site
from plugatlas.sources.datasets import SNAPSHOT
from tests.made_up import make_connection, make_dataframe, make_site
from tests.support import query, rows

ROLE_SQL = "CASE WHEN known IS NULL THEN 'impute' WHEN year(created) < 2023 THEN 'train' ELSE 'test' END"
EARLY = {"datecreated": "2020-01-01T00:00:00Z"}
LATE = {"datecreated": "2023-01-01T00:00:00Z"}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return str(data_root / request.param)


def expected_roles(data_dir, label_expr: str) -> list[tuple]:
    sql = f"SELECT site_id, connection_no, {ROLE_SQL}, known FROM (SELECT *, {label_expr} AS known FROM result) ORDER BY ALL"
    return [tuple(row.values()) for row in query(data_dir, "equipment", sql)]


def test_power_model_outperforms_median_baseline(spark, data_dir):
    result_pdf = power.power_kw_imputation(spark, data_dir).toPandas()
    test_pdf = result_pdf[result_pdf.role == "test"]
    median_kw = result_pdf[result_pdf.role == "train"].known_kw.median()
    assert (
        np.log(test_pdf.predicted_kw / test_pdf.known_kw).abs().mean()
        <= 0.25 * np.log(median_kw / test_pdf.known_kw).abs().mean()
    )


def test_edge_case_connections_get_role_and_predicted_power(spark, awkward_dir):
    predictions = rows(power.power_kw_imputation(spark, awkward_dir))
    label_expr = "if(item.powerkw > 0 AND item.powerkw <= 1000, item.powerkw, NULL)"
    assert [row[:4] for row in predictions] == expected_roles(awkward_dir, label_expr)
    assert all(0 < row[4] <= 1000 for row in predictions)


def test_persisted_power_model_fits_only_training_rows_and_scores_unseen_rows(
    spark, warehouse
):
    features = {"connectiontypeid": 1, "voltage": 230, "amps": 32}
    labelled_sites = [
        make_site(1, *3 * [make_connection(1, kw=7, **features)], **EARLY),
        make_site(2, *9 * [make_connection(1, kw=99, **features)], **LATE),
    ]
    power.PowerModel(warehouse.table("model")).train(
        power.build_power_examples(make_dataframe(spark, SNAPSHOT, labelled_sites))
    )
    unseen_connections = [
        make_connection(1, **features),
        make_connection(2, voltage=400, amps=100),
        make_connection(3, voltage=float("nan"), amps=1),
    ]
    unseen_df = power.build_power_examples(
        make_dataframe(spark, SNAPSHOT, [make_site(3, *unseen_connections)])
    )
    scored_df = power.PowerModel(warehouse.table("model")).predict(unseen_df)
    assert rows(scored_df, "connection_no", "predicted_kw") == [(1, 7), (2, 40), (3, 7)]


def test_current_type_classifier_has_high_recall_for_both_classes(spark, data_dir):
    test_pdf = (
        current_type.power_type_classifier(spark, data_dir)
        .where("role = 'test'")
        .toPandas()
    )
    assert (test_pdf.predicted_type == test_pdf.known_type).groupby(
        test_pdf.known_type
    ).mean().min() >= 0.95


def test_edge_case_connections_get_role_and_probability(spark, awkward_dir):
    predictions = rows(current_type.power_type_classifier(spark, awkward_dir))
    assert [row[:4] for row in predictions] == expected_roles(
        awkward_dir, "if(power_type IN ('AC', 'DC'), power_type, NULL)"
    )
    assert all(
        0 <= probability <= 1 and (probability >= 0.5) == (predicted_type == "DC")
        for *_, probability, predicted_type in predictions
    )


def test_states_are_predicted_from_coordinates(spark, data_dir):
    test_pdf = (
        state.missing_state_imputation(spark, data_dir)
        .where("role = 'test'")
        .toPandas()
    )
    assert (test_pdf.predicted_state == test_pdf.known_state).mean() >= 0.93


def test_edge_case_sites_with_coordinates_get_state_seen_in_training(
    spark, awkward_dir
):
    result_pdf = (
        state.missing_state_imputation(spark, awkward_dir)
        .toPandas()
        .set_index("site_id")
    )
    official_states = {
        row["site_id"]: row["state_code"]
        for row in query(awkward_dir, "official_states")
    }
    located_sites = query(awkward_dir, "sites", "SELECT id FROM result WHERE located")
    assert result_pdf.known_state.to_dict() == {
        row["id"]: official_states.get(row["id"]) for row in located_sites
    }
    assert set(result_pdf.predicted_state) <= set(
        result_pdf[result_pdf.role == "train"].known_state
    )


def assert_good_regions(records_df, expected_count: int) -> None:
    coordinates_df = records_df.selectExpr(
        "id AS site_id", "addressinfo.latitude", "addressinfo.longitude"
    ).distinct()
    result_pdf = (
        regions.cluster_into_regions(records_df)
        .join(coordinates_df, "site_id")
        .toPandas()
    )
    points = result_pdf[["latitude", "longitude"]].to_numpy()
    assigned_centroids = result_pdf[["centre_latitude", "centre_longitude"]].to_numpy()
    by_region = result_pdf.groupby("region_id")
    assert (
        by_region.ngroups == expected_count
        and (by_region.site_id.transform("min") == result_pdf.region_id).all()
    )
    assert np.allclose(
        by_region[["latitude", "longitude"]].transform("mean"),
        assigned_centroids,
        rtol=0,
        atol=1e-9,
    )
    cost = ((points - assigned_centroids) ** 2).sum(axis=1)
    min_cost = (
        ((points[:, None] - np.unique(assigned_centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (cost <= min_cost).mean() >= 0.98 and cost.sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum() + 1e-12


def test_regions_are_compact(spark, data_dir):
    assert_good_regions(SNAPSHOT.read(spark, data_dir), 16)


@pytest.mark.parametrize(("points", "count"), [(1, 1), (5, 5), (16, 16), (40, 16)])
def test_closely_spaced_points_produce_no_empty_regions(spark, points, count):
    sites = [
        make_site(i, at=(40.1 + i % points * 1e-4, 10.1)) for i in range(3 * points)
    ]
    assert_good_regions(make_dataframe(spark, SNAPSHOT, sites), count)


def test_forecast_outperforms_historical_mean(spark, data_dir):
    predictions = forecast.site_growth_forecast(spark, data_dir).collect()
    baseline_rows = query(
        data_dir,
        "sites",
        "SELECT state, count(*) / 144 FROM result WHERE year(created) < 2023 GROUP BY ALL",
    )
    monthly_means = dict(map(dict.values, baseline_rows))
    sql = "SELECT state, month(created), count(*) FROM result WHERE year(created) = 2023 GROUP BY ALL"
    actual = {
        (state_name, month): count
        for state_name, month, count in map(dict.values, query(data_dir, "sites", sql))
    }
    assert {
        (row.state, row.month_start.month): row.actual_sites for row in predictions
    } == {
        (state_name, month): actual.get((state_name, month), 0)
        for state_name in monthly_means
        for month in range(1, 13)
    }
    assert sum(row.forecast_sites for row in predictions) == pytest.approx(
        sum(row.actual_sites for row in predictions), rel=0.12
    )
    errors = [
        (
            abs(row.forecast_sites - row.actual_sites),
            abs(monthly_means[row.state] - row.actual_sites),
        )
        for row in predictions
    ]
    assert np.less(*np.sum(errors, axis=0))


def test_forecast_has_no_leakage_from_holdout_year(spark, awkward_dir):
    snapshot_df = SNAPSHOT.read(spark, awkward_dir)
    forecast_cols = ("state", "month_start", "forecast_sites")
    full_forecast = rows(forecast.forecast_new_sites(snapshot_df), *forecast_cols)
    train_only_forecast = rows(
        forecast.forecast_new_sites(snapshot_df.where(is_training_site())),
        *forecast_cols,
    )
    assert [row[2] for row in full_forecast] == pytest.approx(
        [row[2] for row in train_only_forecast]
    )
    assert all(0 <= row[2] < np.inf for row in full_forecast)


def test_all_historical_sites_contribute_to_forecast(spark):
    recent_sites = [
        make_site(
            i, state="AA", datecreated=f"{2018 + i % 5}-{i % 12 + 1:02d}-01T00:00:00Z"
        )
        for i in range(300)
    ]
    old_site = make_site(999, state="BB", datecreated="2011-05-01T00:00:00Z")
    forecast_df = forecast.forecast_new_sites(
        make_dataframe(spark, SNAPSHOT, [*recent_sites, old_site])
    )
    totals = dict(rows(forecast_df.groupBy("state").sum("forecast_sites")))
    assert 0 < totals["BB"] < 1 and totals["AA"] == pytest.approx(60, rel=0.15)


def test_bulk_import_is_not_treated_as_growth():
    monthly_counts = np.repeat(100 * 1.2 ** np.arange(8), 12)
    monthly_counts[-3] += 50_000
    assert forecast.forecast_next_year(
        forecast.smooth_bulk_imports(monthly_counts)
    ) == pytest.approx(100 * 1.2**8, rel=0.02)
