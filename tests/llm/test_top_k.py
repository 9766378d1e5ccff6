import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from plugatlas.llm.top_k import (
    embedding_neighbours,
    quantise,
    replicate_by_pivots,
    top_inner_products,
)
from tests.llm.made_up import embeddings, with_conflicting_columns
from tests.support import rows


def brute_force(queries: dict, candidates: dict, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = candidates.keys() - {query_id}
        scores = (
            (-sum(map(math.prod, zip(query, candidates[vec_id]))), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def table(spark, vectors):
    return embeddings(spark, vectors, pa.int64())


def make_clustered_vectors(count: int, noise: float) -> dict[int, list[int]]:
    rng = np.random.default_rng(3)
    centres = (
        200 * np.eye(8)[rng.integers(8, size=count)] * rng.uniform(0.7, 1.3, (count, 1))
    )
    return dict(
        enumerate((centres + rng.normal(0, noise, (count, 8))).astype(int).tolist())
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in records
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 20 == 0}
    assert rows(embedding_neighbours(spark, sample_dir)) == brute_force(
        queries, vectors, 20
    )


@pytest.mark.parametrize("noise", [4, 40])
def test_clustered_vectors_with_many_duplicates_match_brute_force_across_tiles(
    spark, noise
):
    vectors = make_clustered_vectors(600, noise) | dict.fromkeys(
        range(600, 900), [250, 3, 0, 0, 0, 0, 0, 0]
    )
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0}
    tile_sizes = {"tile_queries": 16, "tile_candidates": 100}
    result_df = top_inner_products(
        table(spark, queries.items()), table(spark, vectors.items()), 5, **tile_sizes
    )
    assert rows(result_df) == brute_force(queries, vectors, 5)


def test_replicates_clustered_candidates_only_to_relevant_groups(spark):
    df = table(spark, make_clustered_vectors(800, 4).items())
    grouped_df, replicated_df = replicate_by_pivots(
        df.filter("vec_id % 10 = 0"), df, 5, width=8, pivot_count=8
    )
    assert (
        grouped_df.select("group").distinct().count() == 8
        and replicated_df.count() < 800 / 2
    )


def test_cells_in_same_group_use_separate_pruning_bounds(spark):
    df = table(spark, make_clustered_vectors(800, 4).items())
    grouped_df, replicated_df = replicate_by_pivots(
        df.filter("vec_id % 10 = 0"), df, 5, 8, 8, group_count=2
    )
    assert (
        grouped_df.select("group").distinct().count() == 2
        and replicated_df.count() < 800 / 2
    )


def test_breaks_ties_by_smallest_id_in_large_tile(spark):
    vectors = dict(
        enumerate(np.random.default_rng(5).integers(-9, 10, (9000, 3)).tolist())
    )
    # The zero query vector forces every candidate to be replicated to its group.
    queries = {-1: [0, 0, 0]} | {
        vec_id: vectors[vec_id] for vec_id in range(0, 9000, 300)
    }
    result_df = top_inner_products(
        table(spark, queries.items()), table(spark, vectors.items()), 7
    )
    assert rows(result_df) == brute_force(queries, vectors, 7)


@pytest.mark.parametrize(("low", "high"), [(-128, 127), (-129, 128)])
def test_scores_are_exact_for_components_at_int8_boundaries(spark, low, high):
    queries = {1: [low, low]}
    vectors = {2: [high, high], 3: [0, high]}
    result_df = top_inner_products(
        table(spark, queries.items()), table(spark, vectors.items()), 2
    )
    assert rows(result_df) == brute_force(queries, vectors, 2)


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors(spark, k):
    valid = {
        1: [0, 0],
        2: [],
        3: [5, -7],
        4: [5, -7],
        5: [-1, -1, 9],
        6: [2**31 + 1, 3],
        7: [2**30 + 1, 1],
        -8: [-2],
    }
    edge_cases = [
        *valid.items(),
        (3, [5, -7]),
        (None, [1, 1]),
        (9, None),
        (10, [1, None]),
    ]
    df = with_conflicting_columns(table(spark, edge_cases))
    assert rows(top_inner_products(df, df, k)) == brute_force(valid, valid, k)


def test_scores_are_clamped_to_int64_range(spark):
    df = table(spark, [(1, [2**62]), (2, [8]), (3, [-8])])
    result_df = top_inner_products(df.filter("vec_id = 1"), df, 2)
    assert rows(result_df) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan, 1.0], [-math.inf], [None, 1.0], None]
    actual = (
        embeddings(spark, enumerate(vectors))
        .select(quantise(col("embedding"), 64))
        .collect()
    )
    assert [row[0] for row in actual] == [[32, -1], None, None, None, None]


def test_handles_empty_input(spark):
    non_empty_df = table(spark, [(1, [1, 2])])
    empty_df = table(spark, [])
    assert not rows(top_inner_products(non_empty_df, empty_df, 3)) and not rows(
        top_inner_products(empty_df, non_empty_df, 3)
    )
