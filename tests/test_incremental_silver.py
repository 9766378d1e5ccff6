"""Tests that incremental silver loads match a full rebuild and preserve the timestamps of unchanged rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from plugatlas.cross_checks import build_cross_check_sql
from plugatlas.plans.medallion.incremental import (
    IncrementalSilver,
    warehouse_incremental_refresh,
)
from plugatlas.plans.medallion.silver import CONNECTOR, EVSE, LOCATION
from plugatlas.sources.datasets import HISTORY, SNAPSHOT, ZONES
from plugatlas.storage.tables import Table
from tests.made_up import (
    add_parquet_file,
    box,
    make_connection,
    make_dataframe,
    month,
    make_site,
    make_zone,
)
from tests.support import recorded_plans, rows, run_sql, settings


def test_incremental_refresh_counts_match_full_rebuild_diffs(spark, awkward_dir):
    snapshot_times = run_sql(
        awkward_dir, "SELECT DISTINCT epoch_us(snapshot_at) FROM poi_history ORDER BY 1"
    )[0].to_pylist()
    expected = []
    for table_name in (LOCATION, EVSE, CONNECTOR):
        insert_times, counts, rebuild_sql = (
            {},
            [],
            build_cross_check_sql(table_name, frozenset({"records"})),
        )
        for snapshot_at in snapshot_times:
            records_cte = f"WITH records AS (FROM poi_history WHERE epoch_us(snapshot_at) = {snapshot_at})"
            rebuilt = run_sql(
                awkward_dir,
                f"{records_cte} SELECT * EXCLUDE (modified, processed) FROM ({rebuild_sql})",
            )
            current = Counter(tuple(row.values()) for row in rebuilt.to_pylist())
            previous = Counter({row: len(times) for row, times in insert_times.items()})
            counts.append(
                (
                    snapshot_at,
                    table_name,
                    current.total(),
                    (current - previous).total(),
                    (previous - current).total(),
                )
            )
            insert_times = {
                row: (insert_times.get(row, []) + [snapshot_at] * copies)[:copies]
                for row, copies in current.items()
            }
        retained_counts = Counter(
            inserted_at for times in insert_times.values() for inserted_at in times
        )
        expected += [(*row, retained_counts[row[0]]) for row in counts]
    result_df = warehouse_incremental_refresh(spark, awkward_dir)
    assert rows(
        result_df.withColumn("snapshot_at", unix_micros("snapshot_at"))
    ) == sorted(expected)


def test_load_deletes_newest_duplicates_first_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    silver = IncrementalSilver(warehouse, make_dataframe(spark, ZONES, []))
    original_merge = Table.merge

    def load_snapshot(month_number, copies, quantity):
        silver.load(
            make_dataframe(
                spark,
                SNAPSHOT,
                [*copies * [make_site(1)], make_site(2, make_connection(5, quantity))],
            ),
            month(month_number),
        )

    def fail_on_connector_merge(table, *args, **kwargs):
        if table.path.endswith(CONNECTOR):
            raise InterruptedError
        return original_merge(table, *args, **kwargs)

    load_snapshot(1, copies=1, quantity=2)
    load_snapshot(2, copies=3, quantity=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "merge", fail_on_connector_merge)
        load_snapshot(3, copies=2, quantity=2)
    for _ in range(2):
        load_snapshot(3, copies=2, quantity=2)
    with pytest.raises(ValueError, match="older"):
        load_snapshot(2, copies=3, quantity=1)
    assert rows(silver.read(LOCATION).select("location_id", F.month("processed"))) == [
        (1, 1),
        (1, 2),
        (2, 1),
    ]
    assert rows(silver.read(CONNECTOR).select("connector_id", F.month("modified"))) == [
        (51, 1),
        (52, 3),
    ]
    expected_last_load = [
        (CONNECTOR, 2, 1, 0, 1),
        (EVSE, 1, 0, 0, 0),
        (LOCATION, 3, 0, 1, 0),
    ]
    assert [row[1:] for row in rows(silver.loads())[6:]] == expected_last_load


def test_scans_records_once_per_load_and_zones_once_overall(spark, warehouse, tmp_path):
    edge_cases = [
        *2 * [make_site(1, make_connection(None), at=(1, 1))],
        make_site(2**31, make_connection(7, 2)),
        {"id": 3},
    ]
    add_parquet_file(
        tmp_path,
        HISTORY,
        [{**record, "snapshot_at": month(2)} for record in edge_cases],
    )
    add_parquet_file(tmp_path, ZONES, [make_zone("Etc/UTC", box(0, 0, 2, 2))])
    history_df = HISTORY.read(spark, tmp_path)
    silver = IncrementalSilver(warehouse, ZONES.read(spark, tmp_path))
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ), recorded_plans() as plans:
        for snapshot_at in (month(1), month(2)):
            silver.load(
                history_df.filter(col("snapshot_at") == snapshot_at), snapshot_at
            )
    assert [
        "".join(plans).count(f"{dataset.name}.parquet") for dataset in (HISTORY, ZONES)
    ] == [2, 1]
    assert rows(silver.read(LOCATION), "location_id", "timezone") == [
        (None, None),
        *2 * [(1, "Etc/UTC")],
        (3, None),
    ]
    assert rows(silver.read(EVSE), "evse_id", "location_id") == [
        *4 * [(None, 1)],
        (7, None),
    ]
    assert rows(silver.read(CONNECTOR), "connector_id") == [
        (None,),
        (None,),
        (71,),
        (72,),
    ]
