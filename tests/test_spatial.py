"""Tests for spatial jobs on small site layouts that are easy to verify by hand."""

from plugatlas.plans.spatial.fast_coverage import count_hops
from plugatlas.plans.spatial.hubs import find_hubs
from plugatlas.plans.spatial.upgrade_plan import plan_upgrades
from plugatlas.sources.datasets import SNAPSHOT
from tests.made_up import make_connection, make_dataframe, make_site
from tests.support import rows

FAST_CONNECTION = make_connection(1, kw=50)


def test_hops_cross_antimeridian_and_pole(spark):
    start_points = [(0.1, 179.9), (0.2, 179.9), (90, 0.1), (90, 0.2)]
    other_points = [(0.1, -177.4), (0.1, -174.4), (0.1, -160), (86.1, -179.9)]
    sites = [
        make_site(site_id, FAST_CONNECTION, at=point)
        for site_id, point in enumerate(start_points + other_points)
    ]
    assert rows(
        count_hops(make_dataframe(spark, SNAPSHOT, sites), starts=2),
        "cell_y",
        "cell_x",
        "hops",
    ) == [
        (0, -355, 1),
        (0, -349, 2),
        (0, -320, None),
        (0, 359, 0),
        (172, -360, 1),
        (180, 0, 0),
    ]


def test_border_site_is_assigned_lowest_hub_id_without_merging_hubs(spark):
    longitude_by_site = {
        1: 0.0,
        20: 0.002,
        21: 0.003,
        22: 0.003,
        23: 0.003,
        10: -0.002,
        11: -0.003,
        12: -0.003,
        13: -0.003,
        2: 1.0,
    }
    hubs_df = find_hubs(
        make_dataframe(
            spark,
            SNAPSHOT,
            [
                make_site(site_id, at=(1, longitude))
                for site_id, longitude in longitude_by_site.items()
            ],
        )
    )
    assert rows(hubs_df.filter("site_id IN (1, 2, 13, 23)")) == [
        (1, "border", 10, 5),
        (2, "outside", None, None),
        (13, "core", 10, 5),
        (23, "core", 20, 4),
    ]


def test_upgrade_plan_skips_cells_covered_by_first_upgrade(spark):
    cluster_cells = [
        (y, x) for y in range(100, 103) for x in range(100, 103) for _ in range(2)
    ]
    sites = [
        make_site(site_id, at=(y / 16, x / 16))
        for site_id, (y, x) in enumerate([*cluster_cells, (200, 200), (301, 301)])
    ]
    upgrades_df = plan_upgrades(
        make_dataframe(
            spark,
            SNAPSHOT,
            [*sites, make_site(99, FAST_CONNECTION, at=(300 / 16, 300 / 16))],
        )
    )
    assert rows(upgrades_df) == [(1, 101, 101, 18, 1), (2, 200, 200, 1, 0)]
