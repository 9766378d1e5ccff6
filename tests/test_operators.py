"""Tests that compare distributed operators with brute force, using low thresholds to exercise every code path."""

import itertools
import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, spark_partition_id

from plugatlas import sizing
from plugatlas.functions.addresses import trigrams
from plugatlas.operators import nearest, proximity, set_similarity, skew
from plugatlas.operators.components import connected_components
from plugatlas.operators.nearest import find_nearest_neighbor
from plugatlas.operators.ordering import with_global_row_number, with_previous_values
from plugatlas.operators.polygons import ZoneIndex
from plugatlas.operators.proximity import (
    group_points_into_patches,
    label_sites,
    join_within_radius,
)
from plugatlas.operators.set_similarity import (
    generate_candidate_pairs,
    find_similar_sets,
)
from plugatlas.sources.datasets import ZONES
from tests.made_up import box, make_dataframe, make_zone
from tests.support import (
    physical_plan,
    recorded_plans,
    rows,
    settings,
    count_shuffled_rows,
)

SITE_SCHEMA = "site_id bigint, latitude double, longitude double"


def haversine(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a[1:3], *b[1:3]))
    hav_angle = math.sin((lat_b - lat_a) / 2) ** 2
    hav_angle += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav_angle)))


@pytest.fixture(scope="module")
def crowd() -> list[tuple]:
    """Return point clusters of varying density, including one at a pole and one spanning the antimeridian."""
    rng = random.Random(3)
    points = [
        (rng.gauss(40, stddev), rng.gauss(-100, stddev))
        for stddev in (0.02, 0.003, 0.0001)
        for _ in range(150)
    ]
    points += [(rng.uniform(89.98, 90), rng.uniform(-180, 180)) for _ in range(80)]
    points += [
        (rng.gauss(-10, 0.005), (rng.gauss(0, 0.01) % 360) - 180) for _ in range(80)
    ]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    return [(site_id, *point) for site_id, point in enumerate(points)]


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, spark, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": request.param == "broadcast"},
    ):
        yield request.param


def test_radius_join_totals_match_brute_force(spark, crowd, join_strategy, monkeypatch):
    monkeypatch.setattr(proximity, "LEAF_POINTS", 6)
    sites_df = spark.createDataFrame(crowd, SITE_SCHEMA)
    result_df = join_within_radius(
        sites_df,
        sites_df.toDF("weight", "latitude", "longitude"),
        1.0,
        {"weight": F.sum},
    )
    expected = [
        (a[0], sum(b[0] for b in crowd if haversine(a, b) <= 1.0)) for a in crowd
    ]
    assert rows(result_df.groupBy("site_id").sum("weight")) == expected


def test_radius_join_finds_all_patches_within_radius(spark, crowd, monkeypatch):
    monkeypatch.setattr(proximity, "LEAF_POINTS", 3)
    points_df = group_points_into_patches(
        spark.createDataFrame(crowd, SITE_SCHEMA), 0.5
    ).select("patch_id", "latitude", "longitude")
    result_df = join_within_radius(
        points_df, points_df.toDF("other", "latitude", "longitude"), 0.5, by=["other"]
    )
    pairs = list(itertools.product(rows(points_df), repeat=2))
    assert set(rows(result_df)) == {
        (*a, b[0]) for a, b in pairs if haversine(a, b) <= 0.5
    }
    assert all(haversine(a, b) <= 0.5 for a, b in pairs if a[0] == b[0])


def test_radius_join_counts_dense_cluster_without_enumerating_pairs(spark):
    num_sites = 20_000
    sites_df = spark.range(num_sites).selectExpr(
        "id", "40 + id % 200 * 1e-5D AS latitude", "id DIV 200 * 1e-5D AS longitude"
    )
    result_df = join_within_radius(
        sites_df, sites_df.withColumn("sites", lit(1)), 1.0, {"sites": F.sum}
    )
    ((row_count, pair_count),) = rows(result_df.agg(count("*"), F.sum("sites")))
    assert pair_count == num_sites**2 and row_count <= 8 * num_sites


def test_non_broadcast_radius_join_shuffles_each_side_about_once(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    num_sites = 10_000
    sites_df = spark.range(num_sites).selectExpr(
        "id", "40 + id % 100 * 4e-3D AS latitude", "id DIV 100 * 4e-3D AS longitude"
    )
    result_df = join_within_radius(
        sites_df, sites_df.withColumn("sites", lit(1)), 0.25, {"sites": F.sum}
    )
    assert num_sites <= count_shuffled_rows(result_df) <= 2.5 * num_sites
    assert rows(result_df, "id", "sites") == [(i, 1) for i in range(num_sites)]


def test_radius_join_counts_each_target_once_when_hot_leaf_is_split_across_tasks(
    spark, crowd, monkeypatch
):
    monkeypatch.setattr(proximity, "SEARCHES_PER_SLICE", 20)
    sites_df = spark.createDataFrame(crowd, SITE_SCHEMA).withColumn(
        "side", col("site_id") % 2
    )
    targets_df = sites_df.withColumn("kind", col("site_id") % 3).withColumnRenamed(
        "site_id", "weight"
    )
    result_df = join_within_radius(
        sites_df, targets_df, 1.0, {"weight": F.sum}, by=["kind"], same=["side"]
    )
    expected = Counter()
    for a, b in itertools.product(crowd, repeat=2):
        if a[0] % 2 == b[0] % 2 and haversine(a, b) <= 1.0:
            expected[a[0], b[0] % 3] += b[0]
    assert rows(result_df.groupBy("site_id", "kind").sum("weight")) == sorted(
        (*key, total) for key, total in expected.items()
    )


def test_sites_with_unique_coordinates_are_labelled_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)
    num_sites = 2_010
    sites_df = spark.range(num_sites).selectExpr(
        "id AS site_id", "40 + id % 2000 * 1e-6D AS latitude", "id % 2D AS longitude"
    )
    points_df = group_points_into_patches(sites_df, 0.25)
    labels_df = (
        points_df.filter("longitude = 0")
        .select("patch_id", lit(7).alias("label"))
        .distinct()
    )
    labelled_df = label_sites(sites_df, points_df, labels_df)
    assert count_shuffled_rows(labelled_df) == 0
    expected = [
        (i, None, None) if i % 2 else (i, 7, num_sites // 2) for i in range(num_sites)
    ]
    assert rows(labelled_df, "site_id", "label", "label_sites") == expected


def test_nearest_neighbor_excludes_self_and_matches_brute_force(
    spark, crowd, join_strategy, monkeypatch
):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 4)
    sites = crowd + [(1000 + i, *crowd[i % 3][1:]) for i in range(30)]
    sites += [(2001, 0.0, 1.0), (2004, 0.0, 3.0), (2005, 0.0, 2.0)]
    targets = [site for site in sites if site[0] % 3 == 0]
    result_df = find_nearest_neighbor(
        spark.createDataFrame(sites, SITE_SCHEMA),
        spark.createDataFrame(targets, SITE_SCHEMA),
    )
    expected = [
        (a[0], min((round(haversine(a, b), 6), b[0]) for b in targets if b != a)[1])
        for a in sites
    ]
    assert rows(result_df, "site_id", "nearest_site_id") == expected


def test_single_target_has_no_neighbor_and_is_found_from_antipode(spark):
    sites_df = spark.createDataFrame([(1, 10.0, 20.0), (2, -10.0, -160.0)], SITE_SCHEMA)
    actual = rows(find_nearest_neighbor(sites_df, sites_df.filter("site_id = 1")))
    assert actual == [(1, None, None), (2, 1, pytest.approx(6371 * math.pi))]


def test_nearest_neighbor_matches_opposite_poles(spark):
    poles_df = spark.createDataFrame([(1, 90.0, 20.0), (2, -90.0, 0.0)], SITE_SCHEMA)
    assert rows(
        find_nearest_neighbor(poles_df, poles_df), "site_id", "nearest_site_id"
    ) == [(1, 2), (2, 1)]


def test_nearest_neighbor_handles_colocated_sites_duplicates_and_nulls(
    spark, join_strategy
):
    targets = [
        (5, 10.0, 20.0),
        (6, 10.0, 20.0),
        (12, 30.0, 40.0),
        (10, 30.0, 40 + 1e-9),
        (20, 50.0, 60.0),
    ]
    sites = [
        *targets[:4],
        (5, 10.0, 20.0),
        (4, 10.0, 20.0),
        (11, 30.0, 40.0),
        (21, 50.0, 60.0),
        (22, 50.0, 60.0),
    ]
    sites += [
        (30, 0.0, 20.0),
        (31, -0.0, 20.0),
        (40, None, 20.0),
        (None, 1.0, 1.0),
        (50, 9.0, 20.0),
        (50, 8.0, 20.0),
    ]
    sites = spark.createDataFrame(sites, SITE_SCHEMA)
    targets = spark.createDataFrame(targets, SITE_SCHEMA)
    result_df = find_nearest_neighbor(sites, targets).withColumn(
        "distance_km", F.round("distance_km")
    )
    colocated_pairs = [
        (4, 5),
        (5, 6),
        (5, 6),
        (6, 5),
        (10, 12),
        (11, 10),
        (12, 10),
        (21, 20),
        (22, 20),
    ]
    expected = [
        *((*pair, 0) for pair in colocated_pairs),
        (30, 5, 1112),
        (31, 5, 1112),
        *2 * [(50, 5, 111)],
    ]
    assert rows(result_df) == expected
    assert rows(find_nearest_neighbor(sites, targets.limit(0))) == [
        (site_id, None, None) for site_id, *_ in expected
    ]
    assert rows(find_nearest_neighbor(sites.limit(0), targets)) == []


def test_nearest_neighbor_keeps_rows_narrow_and_avoids_shuffle_for_unique_coordinates(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 2_000)
    sites_df = spark.range(505).selectExpr(
        "id AS site_id", "id % 500 * 0.1D AS latitude", "id % 500 * 1e-9D AS longitude"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), recorded_plans() as plans:
        result_df = find_nearest_neighbor(sites_df, sites_df.filter("site_id % 11 = 0"))
        assert count_shuffled_rows(result_df) == 0
    assert not re.search(r"target_[xyz]#", "".join(plans))
    expected = [(i, round(i % 500 / 11) * 11) for i in range(505) if i % 11]
    assert (
        rows(result_df.filter("site_id % 11 > 0"), "site_id", "nearest_site_id")
        == expected
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, join_strategy
):
    chain = [(i, i + 1) for i in range(2000)]
    star = [(2500, i) for i in range(2001, 3000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (7, 6), (3001, 3001)], "node bigint, other bigint"
    )
    labels_df = connected_components(
        spark.range(3002).selectExpr("id AS node", "id AS label"), edges_df
    )
    assert rows(labels_df.groupBy("label").count()) == [
        (0, 2001),
        (2001, 999),
        (3000, 1),
        (3001, 1),
    ]


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 3)])
def test_similar_sets_match_brute_force_jaccard(spark, threshold, monkeypatch):
    monkeypatch.setattr(set_similarity, "SETS_PER_SLICE", 20)
    rng = random.Random(5)
    sets = [
        (set_id, rng.choice("aab"), rng.sample(range(14), rng.randint(1, 12)))
        for set_id in range(300)
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(sets, "set_id bigint, block string, tokens array<int>"),
        threshold,
    )
    assert rows(
        result_df.select(least("set_a", "set_b"), greatest("set_a", "set_b"))
    ) == [
        (a[0], b[0])
        for a, b in itertools.combinations(sets, 2)
        if a[1] == b[1]
        and Fraction(len({*a[2]} & {*b[2]}), len({*a[2], *b[2]})) >= threshold
    ]


@pytest.mark.parametrize("mask_bits", [2, 5, 8])
def test_similar_sets_are_exact_at_threshold_boundary_for_any_set_size(
    spark, monkeypatch, mask_bits
):
    monkeypatch.setattr(set_similarity, "MIN_MASK_BITS", mask_bits)
    rng, sets = random.Random(7), []
    for size in [*range(1, 60), 130, 400]:
        tokens, offset = rng.sample(range(10**6), 2 * size), size * 3 // 17
        sets += [
            tokens[:size],
            tokens[: size * 10 // 7],
            tokens[: size * 10 // 7 + 1],
            tokens[offset : size + offset],
        ]
    sets_df = spark.createDataFrame(
        [(set_id, "a", tokens) for set_id, tokens in enumerate(sets)],
        ["set_id", "block", "tokens"],
    )
    result_df = find_similar_sets(sets_df, Fraction(7, 10))
    assert rows(
        result_df.select(least("set_a", "set_b"), greatest("set_a", "set_b"))
    ) == [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(enumerate(map(set, sets)), 2)
        if 10 * len(a & b) >= 7 * len(a | b)
    ]


@pytest.mark.parametrize("addresses", [5000, 10_000])
def test_candidate_pairs_per_address_are_bounded_in_dense_postcode(
    spark, monkeypatch, addresses
):
    monkeypatch.setattr(set_similarity, "SETS_PER_MASK", 16)
    # Generate synthetic street names.
    rng = random.Random(9)
    syllables = ["".join(pair) for pair in itertools.product("bdfklmnprstv", "aeiou")]
    streets = [
        (
            set_id,
            f"{rng.randint(1, 9999)} {''.join(rng.choices(syllables, k=3))} {rng.choice(['street', 'road'])}",
        )
        for set_id in range(addresses)
    ]
    sets_df = spark.createDataFrame(streets, "set_id bigint, street string")
    sets_df = sets_df.withColumns(
        {"block": lit("1"), "tokens": trigrams(col("street"))}
    )
    assert generate_candidate_pairs(sets_df, Fraction(7, 10)).count() < 10 * addresses


def test_row_number_and_lag_span_range_partitions(spark):
    updates_df = (
        spark.range(3000)
        .selectExpr("if(id < 2000, 0, id DIV 10) AS key", "id AS time")
        .repartition(5)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_global_row_number(updates_df, ["key", "time"], "no")
        lagged_df = with_previous_values(
            updates_df, "key", ["time"], before=col("time")
        )
    assert (
        max(size for _, size in rows(numbered_df.groupBy(spark_partition_id()).count()))
        < 1000
    )
    assert rows(numbered_df, "no", "time") == [(i + 1, i) for i in range(3000)]
    group_starts = {0, *range(2000, 3000, 10)}
    assert rows(lagged_df, "time", "before") == [
        (i, None if i in group_starts else i - 1) for i in range(3000)
    ]


def test_row_number_spreads_ties_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_global_row_number(
            spark.range(0, 3000, 1, 16).selectExpr("1 AS id"), ["id"], "no"
        )
    assert (
        max(size for _, size in rows(numbered_df.groupBy(spark_partition_id()).count()))
        < 1000
    )
    assert rows(numbered_df, "no") == [(i + 1,) for i in range(3000)]


def test_skew_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 600)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 50)
    skewed_df = spark.range(6000).selectExpr("id", "if(id < 3000, 0, id) AS key")
    key_counts_df = skewed_df.filter("id < 5000").groupBy("key").count()
    shuffle_only_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, shuffle_only_conf):
        joined_df = skew.skew_join(skewed_df, key_counts_df, ["key"], "count", "left")
        assert rows(joined_df, "id", "count") == list(
            enumerate(3000 * [3000] + 2000 * [1] + 1000 * [None])
        )
        assert max(joined_df.rdd.glom().map(len).collect()) < 1500


def test_points_in_polygons(spark, join_strategy):
    zones = [
        make_zone("B", box(0, 0, 4, 4), box(1, 1, 2, 2)),
        make_zone("C", [(4, 0), (8, 0), (8, 4), (6, 2), (4, 4)]),
        make_zone("A", box(3, 3, 3.5, 5)),
    ]
    expected = {
        "inside": (0.5, 0.5, "B"),
        "in the hole": (1.5, 1.5, None),
        "on the hole's east edge": (2.0, 1.5, "B"),
        "in the overlap": (3.2, 3.5, "A"),
        "on the shared edge": (4.0, 1.0, "C"),
        "on the south edge": (2.0, 0.0, "B"),
        "on the north edge": (2.0, 4.0, None),
        "in the notch": (6.0, 3.0, None),
        "on the notch's west slope": (5.0, 3.0, None),
        "on the notch's east slope": (7.0, 3.0, "C"),
        "level with the notch's tip": (5.0, 2.0, "C"),
        "out of range": (999.0, 1.0, None),
        "not a number": (1.0, math.nan, None),
        "unknown": (None, 1.0, None),
    }
    points = [(name, x, y) for name, (x, y, _) in expected.items()]
    points_df = spark.createDataFrame(points, "name string, x double, y double")
    located_df = ZoneIndex(make_dataframe(spark, ZONES, zones)).locate(
        points_df, col("y"), col("x")
    )
    assert rows(located_df, "name", "timezone") == sorted(
        (name, timezone) for name, (*_, timezone) in expected.items()
    )
    assert ("BroadcastHashJoin" in physical_plan(located_df)) == (
        join_strategy == "broadcast"
    )


@pytest.mark.parametrize(
    "shape", ["text", "array(named_struct('inner', text))", "map(id, text)"]
)
def test_broadcast_eligibility_depends_on_size_in_bytes(spark, monkeypatch, shape):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)

    def make_text_df(length):
        return (
            spark.range(10)
            .selectExpr("id", f"IF(id > 0, repeat('x', {length}), NULL) AS text")
            .selectExpr(shape)
        )

    assert sizing.is_broadcastable(
        make_text_df(100), 10
    ) and not sizing.is_broadcastable(make_text_df(2000), 10)
    assert not sizing.is_broadcastable(spark.range(1000), 1000)


def test_non_broadcast_zone_join_avoids_skew_on_single_latitude_and_null_coordinates(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    points_df = spark.range(0, 9000, 1, 32).selectExpr(
        "IF(id % 3 = 0, NULL, 1D) AS y", "id / 100 AS x"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        index = ZoneIndex(
            make_dataframe(spark, ZONES, [make_zone("A", box(0, 0, 90, 2))])
        )
        located_df = index.locate(points_df, col("y"), col("x"))
        assert rows(located_df.groupBy("timezone").count()) == [
            (None, 3000),
            ("A", 6000),
        ]
        assert max(located_df.rdd.glom().map(len).collect()) < 2000
