import zlib
from collections import defaultdict

import pytest

from plugatlas.llm.sharding import (
    assign_shards,
    document_shards,
    shard_documents,
    write_shards,
)
from tests.support import rows


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def assert_balanced(shards: dict[int, list], num_shards: int) -> None:
    sizes = [row.size for shard in shards.values() for row in shard]
    assert set(shards) <= set(range(num_shards))
    assert all(
        abs(sum(row.size for row in shards[n]) - sum(sizes) / num_shards) <= max(sizes)
        for n in range(num_shards)
    )


def test_sample_corpus_shards_are_balanced(spark, sample_dir, sample_documents):
    shards = group_by_shard(document_shards(spark, sample_dir))
    assert_balanced(shards, 40)
    contents = {
        doc_id: row["text"].encode() for doc_id, row in sample_documents.items()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(contents.items())
    ]
    assert (
        sorted(
            (*row[:4], row.grown_shard) for shard in shards.values() for row in shard
        )
        == expected
    )


def test_splits_widest_dimension_until_target_size_is_reached(spark):
    grid_df = spark.range(256).selectExpr(
        "id", "'same' AS flat", "id DIV 16 AS x", "id % 16 AS y", "10 AS size"
    )
    sharded_df = assign_shards(grid_df, ["flat", "x", "y"], ["id"], target_bytes=320)
    shards = group_by_shard(sharded_df.select("row.*", "shard", "slot"))
    boxes = [
        {(row.x // 4, row.y // 8) for row in shards[n]} for n in range(len(shards))
    ]
    assert boxes == [
        {(0, 0)},
        {(1, 0)},
        {(0, 1)},
        {(1, 1)},
        {(2, 0)},
        {(3, 0)},
        {(2, 1)},
        {(3, 1)},
    ]


def test_uses_weighted_medians_and_splits_hot_keys(spark):
    points_df = spark.range(900).selectExpr(
        "LEAST(id, 450) AS id", "IF(id < 50, 90, 10) AS size"
    )
    sharded_dfs = [
        assign_shards(df, ["size"], ["id"], shards=5)
        for df in (points_df, points_df.repartition(3))
    ]
    assert_balanced(group_by_shard(sharded_dfs[0].select("row.*", "shard", "slot")), 5)
    assert rows(sharded_dfs[0]) == rows(sharded_dfs[1])


def test_write_shards_round_trips_edge_case_rows(spark, odd_documents, tmp_path):
    write_shards(odd_documents, str(tmp_path / "shards"), shards=3)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ("doc_id", "text", "lang", "source")
    assert rows(stored_df, *columns) == rows(odd_documents, *columns)
    assert_balanced(group_by_shard(stored_df), 3)
    assert set(rows(stored_df.filter("text IS NULL"), "size", "text_crc32")) == {
        (16, 0)
    }


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    assert not rows(shard_documents(no_documents, shards=2))
    with pytest.raises(ValueError, match="shards"):
        shard_documents(no_documents, shards=0)
