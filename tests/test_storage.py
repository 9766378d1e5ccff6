from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from plugatlas.operators.edits import filter_by_sites
from plugatlas.storage import tables
from plugatlas.storage.scratch import (
    materialize,
    scratch_folder,
    shared_folder,
    temporary_checkpoints,
)
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse
from tests.support import physical_plan, recorded_plans, rows


def pairs(spark, *values):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, values))} AS pairs (key, value)"
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    pairs_table = Table(spark, tmp_path / "pairs", max_merged_rows=2)
    pairs_table.replace(
        pairs(spark, (1, "a"), (2, "b"), (2, "c"), (3, "d")), origin="start"
    )
    return pairs_table


def test_replace_records_row_count_and_preserves_snapshot_isolation(spark, table):
    previous_df = table.read()
    version = table.replace(spark.range(5))
    assert (version.number, version.base_rows) == (2, 5)
    assert (previous_df.count(), table.read(1).count(), table.read().columns) == (
        4,
        4,
        ["id"],
    )
    assert spark.read.parquet(table.data_path()).count() == 5
    assert table.unused_paths() == [table.data_path(1)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished table"):
        Table(spark, tmp_path / "nothing").read()


def test_merge_upserts_and_deletes_by_key(spark, table):
    for _ in range(2):
        table.merge(
            pairs(spark, (2, "x"), (3, ""), (4, "y")),
            ["key"],
            removed=col("value") == "",
        )
        assert rows(table.read()) == [(1, "a"), (2, "x"), (4, "y")]
    table.merge(pairs(spark, (3, "back")), ["key"])
    assert rows(table.read()) == [(1, "a"), (2, "x"), (3, "back"), (4, "y")]


def test_small_merges_do_not_rewrite_base_until_compaction_threshold(spark, table):
    base = table.version().base
    base_unchanged = [
        table.merge(pairs(spark, (key, "z")), ["key"]).base == base
        for key in (5, 6, 7, 8)
    ]
    assert base_unchanged == 3 * [True] + [False]
    with pytest.raises(ValueError, match="compact"):
        table.data_path()
    table.compact()
    assert spark.read.parquet(table.data_path()).count() == 8


def test_merge_rejects_different_merge_keys(spark, table):
    table.merge(pairs(spark, (5, "z")), ["key"])
    with pytest.raises(ValueError, match="merged by"):
        table.merge(pairs(spark, (5, "z")), ["value"])


@pytest.mark.parametrize(
    "write", [Table.replace, lambda table, changes_df: table.merge(changes_df, ["key"])]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id < 7, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert (table.read().count(), table.labels()) == (4, {"origin": "start"})


@pytest.mark.parametrize("database", [None, "storage_test"])
def test_view_reflects_replaced_source_table(spark, tmp_path, database):
    warehouse = Warehouse(spark, tmp_path, database)
    warehouse.replace("numbers", spark.range(3))
    warehouse.publish_view(
        "total", f"SELECT sum(id) AS total FROM {warehouse.sql_name('numbers')}"
    )
    warehouse.replace("numbers", spark.range(5))
    assert rows(warehouse.read("total")) == [(10,)]
    assert spark.newSession().catalog.tableExists(warehouse.sql_name("total")) == bool(
        database
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    root = shared_folder(spark)
    assert materialize(spark.range(3)).count() == 3
    assert scratch_folder(spark, "purpose").startswith(root)
    assert (
        Path(root.removeprefix("file:")).as_posix()
        in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


def test_merge_writes_incrementally_and_limits_batch_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BATCHES", 3)
    table = Table(spark, tmp_path / "pairs")
    table.replace(pairs(spark, (-1, "base")))
    table.merge(
        spark.range(5000).selectExpr("int(id) AS key", "'large' AS value"), ["key"]
    )
    changes = [(1, "x"), (2, ""), (1, "y"), (-1, "")]
    versions = [
        table.merge(pairs(spark, change), ["key"], removed=col("value") == "")
        for change in changes
    ]
    batch_sizes = [[count for _, count in version.batches] for version in versions]
    assert batch_sizes == [[5000, 1], [5000, 1, 1], [5000, 2, 1], [5000, 2, 1]]
    assert rows(table.read().filter("key < 4")) == [
        (0, "large"),
        (1, "y"),
        (3, "large"),
    ]


@pytest.mark.parametrize(
    "base", [[], [(None, "kept"), ("a", "old"), ("d", None), ("d", None)]]
)
def test_read_ranks_batches_once_and_skips_key_scan_for_empty_base(
    spark, tmp_path, base
):
    table = Table(spark, tmp_path / "texts")
    schema = "key string, value string"
    table.replace(spark.createDataFrame(base, schema))
    for batch in (
        [("a", "x"), ("b", "x"), ("c", "x")],
        [],
        [("a", None), ("a", None), ("b", "")],
    ):
        table.merge(
            spark.createDataFrame(batch, schema),
            ["key"],
            removed=col("value").eqNullSafe(""),
        )
    with recorded_plans() as plans:
        actual_rows = rows(table.read())
    assert actual_rows == [*base[:1], ("a", None), ("a", None), ("c", "x"), *base[2:]]
    assert "".join(plans).count("Window [") == 1
    if not base:
        assert "".join(plans).count("FileScan") == 1 + len(table.version().batches)


def test_small_site_lookup_uses_predicate_pushdown(spark, tmp_path):
    table = Table(spark, tmp_path / "sites")
    table.replace(spark.range(1000).toDF("site_id"))
    filtered_df = filter_by_sites(table.read(), spark.range(7, 9).toDF("site_id"), 2)
    assert rows(filtered_df) == [
        (7,),
        (8,),
    ] and "PushedFilters: [In(site_id" in physical_plan(filtered_df)


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_published_table_is_external_table_at_fixed_path(spark, tmp_path, format):
    warehouse = Warehouse(spark, tmp_path / "it's here", f"published_{format}", format)
    for replacement_df in (
        spark.range(3),
        spark.range(5),
        spark.range(2).selectExpr("id", "'new' AS column"),
    ):
        warehouse.replace("numbers", replacement_df)
        with pytest.raises(Exception, match="lost"):
            warehouse.replace(
                "numbers",
                spark.range(8).filter("id < 7 OR raise_error('lost') IS NULL"),
            )
        by_path_df = (
            spark.read.format(format)
            .option("recursiveFileLookup", True)
            .load(f"{warehouse.folder}/numbers")
        )
        assert (
            rows(by_path_df) == rows(warehouse.read("numbers")) == rows(replacement_df)
        )
    assert spark.catalog.getTable(warehouse.sql_name("numbers")).tableType == "EXTERNAL"
    warehouse.publish_table("numbers", 1)
    assert (
        warehouse.read("numbers").count(),
        warehouse.table("numbers").read().count(),
    ) == (3, 2)


def test_publish_does_not_overwrite_unowned_folder_or_table(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, "foreign_test")
    spark.range(4).write.parquet(f"{tmp_path}/folder")
    spark.range(4).write.saveAsTable(warehouse.sql_name("managed"))
    with pytest.raises(FileExistsError):
        warehouse.replace("folder", spark.range(1))
    with pytest.raises(ValueError, match="not registered"):
        warehouse.replace("managed", spark.range(1))
    assert (
        warehouse.read_path("folder").count() == warehouse.read("managed").count() == 4
    )


def test_only_temporary_checkpoints_are_cleaned_up(spark):
    retained_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_checkpoints():
        assert (
            materialize(retained_df).count() == 3
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == paths_before and retained_df.count() == 3
