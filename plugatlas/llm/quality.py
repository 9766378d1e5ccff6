"""A document quality classifier that scores document-level features with an additive model.

The features describe text structure rather than vocabulary, so one model works for any language with
space-delimited words. Scoring is a row-wise map and needs no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from plugatlas.llm.additive_model import AdditiveModel, fit_additive_model
from plugatlas.llm.corpus import bounded_sample, assign_fold, read_table
from plugatlas.llm.words import TokenizedTexts, splitmix64_hash, iter_text_slices
from plugatlas.sizing import ensure_parallelism

# Minimum score for a document to be accepted.
QUALITY_THRESHOLD = 0.3

# The number of folds, and the fold held out from training for evaluation.
FOLDS, HELD_OUT_FOLD = 5, 0

# Each of these features is the fraction of a text's words that match the pattern.
WORD_SHAPE_PATTERNS = {
    "shouted_words": r"\p{Lu}\p{Lu}",
    "capitalised_words": r"^\p{Lu}",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"""[^\pL\pM\pN.,;:!?'"()-]""",
    "words_with_mark_runs": r"[^\pL\pM\pN]{2}",
    "letterless_words": r"^\PL+$",
    "sentence_ends": r"[\pL\pN][.!?]$",
    "clause_ends": r"[,;:]$",
}

# Column order of the feature matrix. The terms of a fitted model reference these by index.
FEATURES = (
    *WORD_SHAPE_PATTERNS,
    "short_words",
    "mean_word_length",
    "log_words",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "repeated_trigrams",
)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on a deterministic sample of at most ``max_rows`` labeled documents.

    Only the sample's features are collected to the driver. Labels other than 0 or 1, or with no matching document,
    are ignored. A duplicate id counts once, with its lowest label. If there are no valid labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi"),
        "doc_id",
        max_rows,
    )

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    examples = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurized = examples.select(
        "doc_id", "quality", features_udf("text").alias("features")
    )
    sample = (
        featurized.groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["quality"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. Null text is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_features(texts)))

    return score(text)


def filter_by_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged. Duplicates are all kept or all dropped."""
    return documents.filter(quality_score(col("text"), model) >= threshold)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are zero for a text with no words."""
    slice_features = (
        _extract_slice_features(text_slice) for _, text_slice in iter_text_slices(texts)
    )
    return np.concatenate(
        [
            np.column_stack([values[name] for name in FEATURES])
            for values in slice_features
        ]
    )


def _extract_slice_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    lengths = words.look_up(pc.utf8_length(words.vocabulary))
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    totals = {
        name: words.total(words.matching(pattern))
        for name, pattern in WORD_SHAPE_PATTERNS.items()
    }
    totals |= {
        "short_words": words.total(lengths <= 3),
        "mean_word_length": words.total(lengths),
    }
    totals |= _count_repeats(words)
    per_word = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return per_word | {
        "log_words": np.log1p(words.counts),
        "log_words_per_line": np.log1p(words.counts / line_counts),
    }


def _count_repeats(words: TokenizedTexts) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    vocab_size = max(len(words.vocabulary), 1)
    # Composite key that uniquely identifies each (text, word) pair.
    word_keys = words.owners * vocab_size + words.codes
    distinct_keys, key_counts = np.unique(word_keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, distinct_keys // vocab_size, key_counts - 1)

    # Pack the text index into the low bits of each trigram hash, so that a plain sort keeps them together.
    text_index_bits = num_texts.bit_length()
    trigrams = splitmix64_hash(word_keys[:-2])
    for next_keys in (word_keys[1:-1], word_keys[2:]):
        trigrams = splitmix64_hash(trigrams + next_keys.astype(np.uint64))
    trigrams = np.sort(trigrams.astype(np.int64) << text_index_bits | words.owners[:-2])
    repeated_trigrams = trigrams[1:][trigrams[1:] == trigrams[:-1]]
    return {
        "distinct_words": np.bincount(distinct_keys // vocab_size, minlength=num_texts),
        "commonest_word": max_repeats,
        "stuttered_words": np.bincount(
            words.owners[1:][np.diff(word_keys) == 0], minlength=num_texts
        ),
        "repeated_trigrams": np.bincount(
            repeated_trigrams & ((1 << text_index_bits) - 1), minlength=num_texts
        ),
    }


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train a model on the documents and labels in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        assign_fold(FOLDS) != HELD_OUT_FOLD
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag whether it is accepted and whether it was held out from training."""
    score = quality_score(col("text"), train_quality_model(spark, data_dir))
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    is_held_out = assign_fold(FOLDS).eqNullSafe(HELD_OUT_FOLD)
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
