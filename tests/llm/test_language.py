import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from plugatlas.llm import language
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, generate_text

# Syllables for two synthetic test languages.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren", "tu"),
    "bb": ("zür", "sch", "ig", "ött", "wa"),
}


@pytest.fixture(scope="module")
def corpus(spark):
    langs = list(SYLLABLES) * 30
    return documents(
        spark,
        [
            (n, generate_text(n, 150, SYLLABLES[lang]), lang)
            for n, lang in enumerate(langs)
        ],
    )


def predict_languages(spark, texts, dictionaries, **options):
    prediction = language.identify_language(col("text"), dictionaries, **options)
    return [
        row[0]
        for row in documents(spark, enumerate(texts)).select(prediction).collect()
    ]


def test_held_out_documents_are_classified_and_excluded_from_training(
    spark, sample_dir, sample_documents, tmp_path
):
    predictions = sorted(language.document_languages(spark, sample_dir).collect())
    folds = [
        zlib.crc32(str(doc_id).encode()) % 3 for doc_id in sorted(sample_documents)
    ]
    assert [row.held_out for row in predictions] == [fold == 1 for fold in folds]
    held_out_correct = {
        row.doc_id: row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    }
    assert np.mean(list(held_out_correct.values())) >= 0.98 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert np.mean([row.rejected for row in predictions]) < 0.05

    mislabelled_rows = [
        (doc_id, row["text"], "xx" if doc_id in held_out_correct else row["lang"])
        for doc_id, row in sample_documents.items()
    ]
    documents(spark, mislabelled_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        sorted(language.document_languages(spark, str(tmp_path)).collect())
        == predictions
    )


def test_rejects_low_confidence_predictions_and_scores_full_text(spark, corpus):
    texts = [
        generate_text(100, 40, SYLLABLES["bb"]).upper(),
        generate_text(101, 300, SYLLABLES["aa"])
        + " "
        + generate_text(102, 3000, SYLLABLES["bb"]),
        generate_text(103, 300, ("при", "вет", "мир", "да")),
    ]
    uppercase, mixed_language, unknown = predict_languages(
        spark, texts, language.train_dictionaries(corpus)
    )
    assert (
        uppercase.language == "bb"
        and uppercase.confidence > 0.5
        and mixed_language.closest == "bb"
    )
    assert (
        unknown.language == "und"
        and unknown.closest in SYLLABLES
        and unknown.confidence < 0.5
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus):
    partitionings = (corpus, corpus.repartition(5))
    dictionaries = [
        language.train_dictionaries(df, passages=3, passage_chars=50)
        for df in partitionings
    ]
    assert dictionaries[0] == dictionaries[1] and all(
        len(content.decode()) <= 3 * 51 + 1 for content in dictionaries[0].values()
    )


def test_texts_without_letters_are_undetermined(spark, corpus):
    predictions = predict_languages(
        spark,
        [None, "", " \n", "123 !?", "😀", "中"],
        language.train_dictionaries(corpus),
    )
    assert [tuple(prediction) for prediction in predictions[:-1]] == [
        ("und", 0, 0, "und")
    ] * 5 and predictions[-1].closest in SYLLABLES


def test_handles_edge_case_rows_and_zero_or_one_language(
    spark, odd_documents, no_documents
):
    dictionaries = language.train_dictionaries(odd_documents)
    assert set(dictionaries) == {"en", "de", "fr"}
    prediction = language.identify_language(col("text"), dictionaries)
    assert (
        len(odd_documents.select(prediction).collect()) == len(EDGE_CASE_DOCUMENTS)
        and not no_documents.select(prediction).collect()
    )
    assert tuple(
        predict_languages(spark, ["word"], language.train_dictionaries(no_documents))[0]
    ) == ("und", 0, 0, "und")
    assert predict_languages(spark, ["word"], {"xx": b"a"})[0].language == "xx"


def test_raises_on_too_many_languages(corpus, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        language.train_dictionaries(corpus)
