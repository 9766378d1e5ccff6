import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from plugatlas.llm import quality, words
from plugatlas.llm.additive_model import fit_additive_model
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import rows


def labels(spark, label_rows):
    return spark.createDataFrame(label_rows, "doc_id long, quality int")


def test_main_effects_learn_interval_but_xor_requires_pairwise_terms():
    points = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    train, test = points[:4000], points[4000:]

    def fit_and_evaluate(label_fn, **options):
        model = fit_additive_model(train, label_fn(train).astype(float), **options)
        return np.mean((model.probability(test) > 0.5) == label_fn(test)), model

    def xor(x):
        return (x[:, 1] > 0) != (x[:, 3] > 0)

    assert fit_and_evaluate(lambda x: abs(x[:, 2]) < 0.4, pairs=0)[0] > 0.97
    assert fit_and_evaluate(xor, pairs=0)[0] < 0.6
    accuracy, model = fit_and_evaluate(xor, pairs=1)
    assert accuracy > 0.95 and model.terms[-1].features == (1, 3)


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            quality.FEATURES,
            quality.extract_features(pa.array(["Go go go go go\nNOW!! 42 |"]))[0],
        )
    )
    assert features["log_words"] == np.log1p(8) and features[
        "log_words_per_line"
    ] == np.log1p(4)
    counts = {name: value * 8 for name, value in features.items()}
    assert (
        counts["shouted_words"],
        counts["capitalised_words"],
        counts["letterless_words"],
    ) == (1, 2, 2)
    assert (
        counts["distinct_words"],
        counts["stuttered_words"],
        counts["repeated_trigrams"],
    ) == (5, 3, 1)


def test_features_are_independent_of_batching(monkeypatch):
    texts = [row[1] for row in EDGE_CASE_DOCUMENTS]
    unbatched = np.concatenate(
        [quality.extract_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(quality.extract_features(pa.array(texts)), unbatched)
    monkeypatch.setattr(words, "SLICE_BYTES", 100)
    assert np.array_equal(quality.extract_features(pa.array(texts)), unbatched)
    assert not unbatched[:3].any()


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = {
        row.doc_id: row for row in quality.document_quality(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    label_rows = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [label for label in label_rows if scored[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scored[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert {
        row.doc_id: row
        for row in quality.document_quality(spark, str(tmp_path)).collect()
    } == scored


def test_filters_out_long_document_with_trailing_noise(spark):
    texts = [
        generate_text(n, 200) if n % 2 else generate_text(n, 200).replace(" ", "### ")
        for n in range(60)
    ]
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    model = quality.fit_quality_model(documents(spark, enumerate(texts)), labels_df)
    test_df = documents(
        spark,
        [
            (0, generate_text(99, 3000)),
            (
                1,
                generate_text(99, 3000)
                + generate_text(98, 30_000).replace(" ", "### "),
            ),
        ],
    )
    assert rows(quality.filter_by_quality(test_df, model), "doc_id") == [(0,)]


def test_training_sample_respects_max_rows(spark):
    docs_df = documents(spark, [(n, "text") for n in range(300)])
    model = quality.fit_quality_model(
        docs_df, labels(spark, [(n, 1) for n in range(900)]), max_rows=48
    )
    assert model.probability(np.zeros((1, len(quality.FEATURES)))) == pytest.approx(
        49 / 50
    )


def test_edge_case_rows_are_scored_and_preserved(spark, odd_documents):
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, 0),
            (4, 1),
            (5, 1),
            (5, 0),
            (7, 1),
            (8, None),
            (None, 1),
            (99, 1),
            (6, 7),
        ],
    )
    model = quality.fit_quality_model(odd_documents, labels_df)
    scores = rows(
        odd_documents.select("doc_id", quality.quality_score(col("text"), model))
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    assert rows(quality.filter_by_quality(odd_documents, model, threshold=0)) == rows(
        odd_documents
    )


def test_scores_default_to_one_half_without_labels(spark, odd_documents, no_documents):
    model = quality.fit_quality_model(no_documents, labels(spark, []))
    assert set(
        rows(odd_documents.select(quality.quality_score(col("text"), model)))
    ) == {(0.5,)}
    assert not rows(quality.filter_by_quality(no_documents, model))
