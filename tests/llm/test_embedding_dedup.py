import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plugatlas.llm.embedding_dedup import embedding_duplicates, group_near_duplicates
from plugatlas.llm.links import UnionFind, count_slices, assign_tiles
from tests.llm.made_up import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force(
    matrix: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    components = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "noise", "options"),
    [
        (64, 0.93, 0.28, {}),
        (64, 0.93, 0.28, {"cell_rows": 100, "slice_rows": 100}),
        (11, 0.99, 0.15, {"cell_rows": 2}),
        (3, 0.999, 0.2, {"cell_rows": 2, "slice_rows": 50}),
    ],
)
def test_pairs_near_threshold_match_brute_force(
    spark, width, threshold, noise, options
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(12, width))[rng.integers(-6, 12, 700).clip(0)]
    matrix = centroids + rng.normal(0, noise, centroids.shape)
    matrix[::5] = matrix[0]
    matrix[1::50] *= 1000
    labels = rng.integers(-2, 2, len(matrix)).clip(0)
    vectors = embeddings(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), pa.float64()
    )
    expected = brute_force(matrix, labels, threshold)
    assert len({degree for _, degree, *_ in expected}) > 8
    assert rows(group_near_duplicates(vectors, threshold, **options)) == expected


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force(
        np.array(table["embedding"].to_pylist()), table["label"].to_numpy(), 0.93
    )
    assert rows(embedding_duplicates(spark, sample_dir)) == expected


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        (None, 1),
        ([0.0, 0.0], 1),
        ([], 1),
        ([1.0, None], 1),
        ([1.0, math.nan], 1),
        ([math.inf, 0.0], 1),
    ]
    singletons = [
        (vec_id, *row)
        for vec_id, row in enumerate(2 * [*invalid_vectors, ([1.0, 0.0], None)])
    ]
    duplicates = [(20, [1.0, 0.0], 1), (20, [1.0, 0.0], 1), (21, [1e300], 1)]
    duplicates += [(22, [1e-300, -0.0, 0.0], 1), (23, [1.0, -0.0], 1)]
    vectors = embeddings(
        spark,
        [*singletons, *duplicates, (24, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)],
        pa.float64(),
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons] + [
        (vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)
    ]
    assert rows(group_near_duplicates(with_conflicting_columns(vectors), 0.93)) == [
        *expected,
        (24, 0, 24, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not rows(group_near_duplicates(embeddings(spark, []), 0.93))


def test_skewed_bucket_is_split_into_bounded_tiles_covering_all_pairs(spark):
    members = spark.range(900).selectExpr("id", "IF(id < 600, 0, id) AS bucket")
    with_slice_counts, _ = count_slices(members, ["bucket"], slice_rows=100)
    tiles = assign_tiles(with_slice_counts, "id")
    tile_sizes = rows(tiles.filter("bucket = 0").groupBy("low", "high").count())
    assert [tile[:2] for tile in tile_sizes] == [
        (low, high) for low in range(6) for high in range(low, 6)
    ]
    assert (
        max(size for *_, size in tile_sizes) < 260
        and tiles.filter("bucket > 0").count() == 300
    )


def test_union_find_resolves_long_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 5000))
    union_find = UnionFind(5000)
    union_find.link(chain[:-1], chain[1:])
    assert union_find.roots.tolist() == [0] + [1] * 4999
