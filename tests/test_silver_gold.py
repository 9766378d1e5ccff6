"""Tests for the silver tables and gold views against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id

from plugatlas.functions.equipment import (
    charging_speed,
    count_connectors_with_id,
    rated_kw,
)
from plugatlas.plans.medallion import gold
from plugatlas.plans.medallion.bronze import bronze_sorted_by_id, with_lineage
from plugatlas.plans.medallion.gold import charging_stations_over_time, publish_gold
from plugatlas.plans.medallion.silver import (
    CONNECTOR,
    EVSE,
    LOCATION,
    SILVER_STAGES,
    replace_silver,
)
from plugatlas.plans.quality.keys import count_rows_per_step
from plugatlas.plans.quality.sites import (
    ACCEPTED_SITES,
    SITE_QUARANTINE,
    quarantine_sites,
)
from plugatlas.sources.datasets import SNAPSHOT, ZONES
from tests.made_up import (
    NEW_YEAR,
    add_parquet_file,
    box,
    make_connection,
    make_dataframe,
    make_site,
    make_zone,
)
from tests.support import (
    assert_matches_sql,
    physical_plan,
    recorded_plans,
    rows,
    settings,
    count_shuffled_rows,
)

SITES = [
    make_site(
        1,
        make_connection(12, 11, 7.4, 10),
        make_connection(121, None, 50.0, 30, voltage=400.9, amps=1e12),
        at=(34.05, -118.25),
        state="CA",
        street="1 Main St",
        dateplanned="2021-06-01T23:59:59Z",
        operatorinfo={"title": "Volt"},
    ),
    make_site(
        2,
        make_connection(20, 2, 6.6, 20),
        make_connection(21, 1),
        state="NY",
        dateplanned="2021-06-01T00:00:00Z",
    ),
    make_site(
        3, make_connection(300_000_000, 1, 400.0, 30), operatorinfo={"title": "Amp"}
    ),
    make_site(
        4,
        make_connection(40, 0, 22.0),
        dateplanned="2022-03-04T12:00:00Z",
        operatorinfo={"title": "Ohm"},
    ),
    make_site(5, dateplanned="not a date"),
    {"id": 6},
]

# Expected speed band by power in kW, as (AC, DC, unknown power type).
BANDS = {
    -1: (None, "Slow", None),
    2: 3 * ("Ultra Low Power",),
    2.5: (None, "Slow", None),
    6: 3 * ("Low Power",),
    6.6: (None, "Slow", None),
    43: ("Slow", "Slow", None),
    49: (None, "Slow", None),
    49.5: 3 * (None,),
    49.995: 3 * ("Fast",),
    100.5: 3 * (None,),
    150: 3 * ("Rapid (Ultra Fast)",),
    350: 3 * ("Ultra Rapid (High Power)",),
    350.01: 3 * ("Ultra Rapid+",),
    100_000: 3 * ("Unknown Power",),
    float("inf"): 3 * ("Unknown Power",),
}


def make_bronze_df(spark, sites):
    return with_lineage(
        make_dataframe(spark, SNAPSHOT, sites), lit("made-up.json"), NEW_YEAR
    )


def make_connectors_df(spark, sites):
    bronze_df = make_bronze_df(spark, sites)
    upstream_df = None
    for build_stage in SILVER_STAGES.values():
        upstream_df = build_stage(bronze_df, upstream_df)
    return upstream_df


@pytest.mark.parametrize(
    ("ansi", "time_zone"), [(True, "UTC"), (False, "Pacific/Auckland")]
)
def test_silver_and_gold_match_expected_results(spark, warehouse, ansi, time_zone):
    with settings(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": time_zone}
    ):
        zones_df = make_dataframe(
            spark, ZONES, [make_zone("America/Los_Angeles", box(-125, 24, -115, 50))]
        )
        replace_silver(warehouse, make_bronze_df(spark, SITES), zones_df)
        publish_gold(warehouse)
        read = warehouse.read
        assert [
            read(name).count()
            for name in (LOCATION, EVSE, CONNECTOR, "charger_master_info")
        ] == [6, 6, 16, 16]
        assert rows(read(LOCATION), "address", "timezone")[-2:] == [
            ("", None),
            ("1 Main St", "America/Los_Angeles"),
        ]
        columns = ("evse_id", "connector_id", "phase", "voltage", "amperage")
        assert rows(read(CONNECTOR).filter("evse_id > 12"), *columns) == [
            (20, 201, 3, None, None),
            (20, 202, 3, None, None),
            (21, 211, 1, None, None),
            (121, 1211, 1, 400, None),
            (300_000_000, None, 1, None, None),
        ]
        assert rows(read("charger_count_by_state")) == [
            (None, "DC", 0),
            ("CA", "AC", 11),
            ("CA", "DC", 1),
            ("NY", None, 1),
            ("NY", "AC", 2),
        ]
        expected_band_counts = {
            None: 2,
            "Fast": 1,
            "Slow": 11,
            "Ultra Rapid+": 0,
            "Unknown Power": 1,
        }
        assert dict(rows(read("charger_power_distribution"))) == expected_band_counts
        assert rows(read("charging_stations_over_time")) == [
            (date(2021, 6, 1), 2),
            (date(2022, 3, 4), 1),
        ]
        assert rows(read("key_metrics")) == [(3, Decimal("36.306667"), 2)]


def test_duplicate_connection_id_causes_join_fan_out(spark, warehouse):
    bronze_df = make_bronze_df(
        spark, [make_site(1, make_connection(9)), make_site(2, make_connection(9))]
    )
    replace_silver(warehouse, bronze_df, make_dataframe(spark, ZONES, []))
    publish_gold(warehouse)
    assert [
        warehouse.read(name).count()
        for name in (EVSE, CONNECTOR, "charger_master_info")
    ] == [2, 8, 16]


def test_large_quantity_is_fully_exploded(spark):
    connectors_df = make_connectors_df(
        spark, [make_site(1, make_connection(1, 25_001))]
    )
    assert rows(
        connectors_df.agg(count_distinct("connector_id"), F.max("connector_id"))
    ) == [(25_001, 125_001)]


def test_step_row_counts_are_computed_without_materializing_tables(spark):
    duplicates_df = make_dataframe(
        spark, SNAPSHOT, 200 * [make_site(1, make_connection(1, 2))]
    )
    counts = dict(rows(count_rows_per_step(duplicates_df), "step_name", "row_count"))
    assert [counts[name] for name in (EVSE, CONNECTOR, "charger_master_info")] == [
        200**2,
        2 * 200**4,
        2 * 200**7,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_step_row_count_is_null_on_bigint_overflow(spark, ansi):
    snapshot_df = make_dataframe(
        spark,
        SNAPSHOT,
        [*600 * [make_site(1, make_connection(1))], make_site(2, make_connection(2))],
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        counts = dict(rows(count_rows_per_step(snapshot_df), "step_name", "row_count"))
    assert (counts[CONNECTOR], counts["charger_master_info"]) == (600**4 + 1, None)


def test_speed_bands(spark):
    cases = [
        (float(kw), power_type, band)
        for kw, bands in BANDS.items()
        for power_type, band in zip(("AC", "DC", None), bands)
    ]
    cases_df = spark.createDataFrame(cases, "kw double, power_type string, band string")
    cases_df = cases_df.withColumn("power_kw", rated_kw(col("kw")))
    assert rows(cases_df.filter(~charging_speed().eqNullSafe(col("band")))) == []


def test_sorted_results_are_ordered_across_partitions(spark, sample_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        dates = [
            row.commissioned
            for row in charging_stations_over_time(spark, sample_dir).collect()
        ]
        row_numbers, ids = zip(
            *bronze_sorted_by_id(spark, sample_dir).select("row_no", "id").collect()
        )
    assert dates == sorted(dates)
    assert list(ids) == sorted(ids) and list(row_numbers) == list(
        range(1, len(ids) + 1)
    )


def test_validation_stores_full_records_and_counts_quarantine_reasons(spark, warehouse):
    valid_fields = {"at": (1, 1), "datecreated": "2020-01-02T03:04:05Z"}
    invalid_site = make_site(
        2,
        make_connection(None, 101, float("nan")),
        generalcomments="kept",
        **valid_fields,
    )
    snapshot_df = make_dataframe(
        spark,
        SNAPSHOT,
        [
            make_site(1, **valid_fields),
            invalid_site,
            invalid_site,
            make_site(2**31, make_connection(None), **valid_fields),
        ],
    )
    counts = {
        code: count
        for code, count in quarantine_sites(snapshot_df, warehouse).items()
        if count
    }
    assert counts == {"connection_id": 2, "power": 1, "quantity": 1, "site_id": 1}
    assert (
        warehouse.read(ACCEPTED_SITES).collect()
        == snapshot_df.filter("id = 1").collect()
    )
    assert rows(
        warehouse.read(SITE_QUARANTINE), "id", "generalcomments", "reasons"
    ) == [
        (2, "kept", "connection_id,power,quantity"),
        (2**31, None, "connection_id,site_id"),
    ]


def test_reports_count_fan_out_within_two_scans_without_materializing_rows(
    spark, tmp_path
):
    hot_key_site = make_site(1, make_connection(1, 2, 50.0, 30), state="CA")
    add_parquet_file(
        tmp_path,
        SNAPSHOT,
        [
            *200 * [hot_key_site],
            make_site(2, make_connection(2, 1, 3.0, 10), state="NY"),
        ],
    )
    expected = {
        gold.power_frequency: [(3, 1), (50, 2 * 200**4)],
        gold.charger_power_distribution: [("Fast", 2 * 200**4), ("Low Power", 1)],
        gold.charger_count_by_state: [("CA", "DC", 2 * 200**7), ("NY", "AC", 1)],
        gold.key_metrics: [(2, 50, 0)],
    }
    for report, expected_rows in expected.items():
        with recorded_plans() as plans:
            result_df = report(spark, str(tmp_path))
        assert "".join([*plans, physical_plan(result_df)]).count("FileScan") <= 2
        assert rows(result_df) == expected_rows


def test_hot_key_connectors_are_distributed_across_partitions(spark):
    connectors_df = make_connectors_df(spark, 30 * [make_site(1, make_connection(1))])
    partition_sizes = [
        size for _, size in rows(connectors_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 30**4
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_low_fan_out_master_rows_are_not_shuffled_after_join(spark, tmp_path):
    add_parquet_file(
        tmp_path,
        SNAPSHOT,
        [
            make_site(1, make_connection(1, 1000)),
            *2 * [make_site(2, make_connection(2))],
        ],
    )
    master_df = gold.charger_master_info(spark, str(tmp_path))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffled_rows(master_df) < 1100
    assert len(master_df.collect()) == 1000 + 2**7


def test_hot_key_master_rows_are_distributed_across_partitions(spark, tmp_path):
    add_parquet_file(tmp_path, SNAPSHOT, 6 * [make_site(1, make_connection(1))])
    master_df = gold.charger_master_info(spark, str(tmp_path))
    partition_sizes = [
        size for _, size in rows(master_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 6**7 and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_master_rows_match_reference_sql_with_and_without_repartitioning(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gold, "_COPIES_IN_PLACE", 4, raising=False)
    duplicate_key_sites = [
        make_site(1, make_connection(9)),
        make_site(2, make_connection(9)),
        *2 * [make_site(3, make_connection(3, 2, 50.0, 30))],
    ]
    unmatched_sites = [
        make_site(2**31, make_connection(4)),
        make_site(5, make_connection(None), make_connection(5, -1)),
        {"id": 6},
    ]
    add_parquet_file(
        tmp_path,
        SNAPSHOT,
        [
            *duplicate_key_sites,
            *unmatched_sites,
            make_site(7, make_connection(300_000_000)),
        ],
    )
    add_parquet_file(tmp_path, ZONES, [])
    master_df = gold.charger_master_info(spark, str(tmp_path))
    assert rows(master_df.groupBy("location_id").count()) == [
        (1, 8),
        (2, 8),
        (3, 2 * 2**7),
        (7, 1),
    ]
    assert_matches_sql(master_df, "charger_master_info", tmp_path)


def test_count_connectors_with_id_matches_brute_force_count(spark):
    connection_ids = [
        0,
        12,
        -12,
        2_147_483,
        -2_147_483,
        21_474_836,
        214_748_364,
        -214_748_364,
        214_748_365,
        -(2**31),
    ]
    cases = [
        (key, count) for key in sorted(connection_ids) for count in (0, 7, 9, 100, 1500)
    ]
    cases_df = spark.createDataFrame(cases, "id int, count bigint")
    assert rows(
        cases_df.withColumn("found", count_connectors_with_id(col("id"), col("count")))
    ) == [
        (
            key,
            count,
            sum(-(2**31) <= int(f"{key}{unit + 1}") < 2**31 for unit in range(count)),
        )
        for key, count in cases
    ]


def test_standalone_reports_do_not_modify_silver_tables(spark, warehouse, awkward_dir):
    zones_df = make_dataframe(
        spark, ZONES, [make_zone("America/Los_Angeles", box(-125, 24, -115, 50))]
    )
    replace_silver(warehouse, make_bronze_df(spark, SITES), zones_df)
    rows_before = [rows(warehouse.read(name)) for name in (LOCATION, EVSE, CONNECTOR)]
    for report in (*gold.GOLD_VIEWS, "power_frequency"):
        getattr(gold, report)(spark, awkward_dir)
    assert [
        rows(warehouse.read(name)) for name in (LOCATION, EVSE, CONNECTOR)
    ] == rows_before
