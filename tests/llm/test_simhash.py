import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plugatlas.llm import simhash
from plugatlas.llm.golay import GENERATOR_POLYNOMIAL, GolayKeys
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    reference_connected_components,
)
from tests.support import rows, settings


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = itertools.combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_decode_returns_codeword_within_three_bits_and_neighbours_at_four():
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate(
            [codewords, codewords ^ GENERATOR_POLYNOMIAL << shift]
        )
    codewords.sort()
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(1 << 23, size=300)
    for word, (nearest, *neighbours) in zip(words, GolayKeys(2).decode(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert distances[nearest] <= 3 and set(neighbours) - {-1} == set(
            np.flatnonzero(distances == 4)
        )


@pytest.mark.parametrize("distance", [2, 4, 8])
def test_fingerprints_within_hamming_distance_share_bucket_key(distance):
    rng = random.Random(distance)
    golay = GolayKeys(distance)
    error_masks = {1 << a | 1 << b for a in range(64) for b in range(64)}
    error_masks |= {
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(2000)
    }
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        base_keys, _ = golay.keys(to_signed_int64([base]))
        keys, row_indices = golay.keys(
            to_signed_int64(base ^ mask for mask in error_masks)
        )
        assert len(set(row_indices[np.isin(keys, base_keys)])) == len(error_masks)
        assert distance > 2 or len(base_keys) <= 16


@pytest.mark.parametrize("distance", [2, 3])
def test_dense_clusters_match_brute_force_across_tiles_and_batches(spark, distance):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(3)]
    perturbed = (
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(700)
    )
    values = to_signed_int64(set(perturbed)).tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        edges = rows(simhash.link_fingerprints(df, distance, slice_rows=16))
    assert reference_connected_components(values, edges) == reference_groups(
        {value: value for value in values}, distance
    )


def make_near_duplicate_fingerprints(spark, size: int):
    """Build distinct fingerprints that vary only at fixed bit positions, simulating many near-duplicates."""
    bits = [0, 7, 13, 21, 22, 30, 35, 42, 43, 50, 62, 63]
    patterns = random.Random(size).sample(range(1 << len(bits)), size)
    values = to_signed_int64(
        sum((pattern >> n & 1) << bit for n, bit in enumerate(bits))
        for pattern in patterns
    ).tolist()
    return values, spark.createDataFrame(pa.table({"fingerprint": values}))


@pytest.mark.parametrize(("distance", "size"), [(1, 500), (2, 150)])
def test_hot_bucket_components_match_brute_force(spark, distance, size):
    values, df = make_near_duplicate_fingerprints(spark, size)
    expected = reference_groups({value: value for value in values}, distance)
    edges = rows(simhash.link_fingerprints(df, distance, slice_rows=4))
    assert (
        reference_connected_components(values, edges) == expected
        and 1 < len(set(expected.values())) < size
    )


def test_hot_bucket_replication_factor_is_bounded(spark):
    values, df = make_near_duplicate_fingerprints(spark, 4096)
    # Each fingerprint is replicated to 65 probe keys, plus at most nine slices in each of 16 buckets.
    assert simhash.tile_fingerprints(df, 2, slice_rows=16).count() <= (
        65 + 9 * 16
    ) * len(values)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_documents):
    fingerprints = {
        doc_id: reference_fingerprint(row["text"])
        for doc_id, row in sample_documents.items()
    }
    groups = reference_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert rows(simhash.near_duplicate_documents(spark, sample_dir)) == expected


def test_deduplication_keeps_one_document_per_group(spark):
    original = generate_text(1, 3000)
    texts = [
        original + " more",
        generate_text(2, 3000),
        original.upper(),
        original.replace(" ", "\n"),
        "É b",
        "é b",
    ]
    assert rows(
        simhash.drop_near_duplicates(documents(spark, enumerate(texts))), "doc_id"
    ) == [(0,), (1,), (4,), (5,)]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    groups = simhash.group_similar_documents(odd_documents).collect()
    expected = sorted(reference_fingerprint(row[1]) for row in EDGE_CASE_DOCUMENTS)
    assert sorted(row.fingerprint % 2**64 for row in groups) == expected
    assert [row.component_id for row in groups if row.fingerprint == 0] == [1] * 4
    deduped_df = simhash.drop_near_duplicates(odd_documents)
    assert deduped_df.columns == odd_documents.columns
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        7,
        8,
        8,
        2**63 - 1,
    ]
    assert not rows(simhash.drop_near_duplicates(no_documents))
