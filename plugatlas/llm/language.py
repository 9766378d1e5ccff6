"""Compression-based language identification: a text compresses best with a zstandard dictionary of its language.

Each language gets a raw-content dictionary of its most frequent words. Identification is a row-wise map with no
shuffle, and compresses each full text once per language.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    length,
    lit,
    substr,
)

from plugatlas.llm.corpus import HASH_RANGE, assign_fold, read_table, uniform_hash
from plugatlas.llm.words import iter_text_slices
from plugatlas.sizing import ensure_parallelism
from plugatlas.storage.scratch import materialize_with_count

UNDETERMINED = "und"

# The held-out fold is excluded from training and used to evaluate the dictionaries.
FOLDS, HELD_OUT_FOLD = 3, 1

# Every task holds all dictionaries in memory, so training rejects inputs with more languages than this.
MAX_LANGUAGES = 500

# Lower levels search for too few matches to distinguish short texts.
_COMPRESSION_LEVEL = 6

# Texts are compressed in independent chunks of this size. Otherwise a long text would soon act as its own
# dictionary, and only its beginning would affect the prediction.
_CHUNK_BYTES = 2048


def train_dictionaries(
    documents: DataFrame,
    *,
    passages: int = 1000,
    passage_chars: int = 1024,
    dictionary_bytes: int = 128 << 10,
) -> dict[str, bytes]:
    """Train a compression dictionary for each ``lang`` on a deterministic sample of its texts.

    Only the sample is collected to the driver. It covers at most ``passages`` documents per language, taking a
    passage of ``passage_chars`` characters from a random offset in each. Rows with a null language or no letters
    are ignored, so the result may be empty.
    """
    labelled = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts, n_languages = materialize_with_count(
        labelled.groupBy("lang").agg(count("*").alias("rows"))
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"Up to {MAX_LANGUAGES} languages can be learned, not {n_languages}"
        )

    hashed = labelled.select(
        "lang", "text", uniform_hash(0, "doc_id").alias("draw")
    ).join(broadcast(counts), "lang")
    start = col("draw") % greatest(length("text") - passage_chars + 1, lit(1)) + 1
    candidates = hashed.filter(col("draw") / HASH_RANGE < 2 * passages / col("rows"))
    excerpts = candidates.select(
        "lang", "draw", substr("text", start, lit(passage_chars)).alias("passage")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "passage")
    )
    sample = (
        excerpts.withColumn("turn", row_number)
        .filter(col("turn") <= passages)
        .toArrow()
    )

    # Count each word once per passage, so that repetition within one text cannot inflate its frequency.
    word_counts = defaultdict(Counter)
    for language, passage in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["passage"]).to_pylist()
    ):
        word_counts[language].update(set(passage.split()))
    return {
        language: _build_dictionary(words, dictionary_bytes)
        for language, words in word_counts.items()
    }


def identify_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> Column:
    """Predict a text's language as a struct of ``closest``, ``margin``, ``confidence`` and ``language``.

    ``closest`` is the language that compresses the text best; ties are broken by larger dictionary, then by name.
    ``margin`` is the fraction of bytes saved relative to the runner-up, or 1 if there is none. ``confidence`` rises
    from 0 towards 1 with the margin, and is 0.5 at ``min_margin``. ``language`` equals ``closest`` unless the
    margin is below ``min_margin``, in which case the prediction is rejected and it is ``und``.

    If the text is null or has no letters, or there are no dictionaries, both labels are ``und`` and both scores 0.
    """
    languages = sorted(
        dictionaries, key=lambda language: (-len(dictionaries[language]), language)
    )
    contents = [dictionaries[language] for language in languages]
    labels = np.array([*languages, UNDETERMINED])

    @arrow_udf("struct<closest:string,margin:double,confidence:double,language:string>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_create_compressor(content) for content in contents]
        for texts in batches:
            results = [
                _find_best_compressor(text_slice, compressors)
                for _, text_slice in iter_text_slices(texts)
            ]
            best_idx, margin = map(np.concatenate, zip(*results))
            accepted_idx = np.where(margin >= min_margin, best_idx, -1)
            confidence = np.divide(
                margin, margin + min_margin, out=np.zeros(len(margin)), where=margin > 0
            )
            columns = [labels[best_idx], margin, confidence, labels[accepted_idx]]
            yield pa.StructArray.from_arrays(
                columns, ["closest", "margin", "confidence", "language"]
            )

    return identify(text)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Lowercase the texts and replace each run of digits, punctuation and line breaks with a space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r" ?[^\pL\pM ][^\pL\pM]*", " "
    )


def _build_dictionary(words: Counter, size: int) -> bytes:
    """Build a dictionary with the most frequent words last, where back-references are cheapest to encode."""
    sorted_words = sorted(words, key=lambda word: (words[word], -len(word), word))
    return f" {' '.join(sorted_words)} ".encode()[-size:]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # Pad the content, because zstandard ignores dictionaries shorter than eight bytes.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, source_size=_CHUNK_BYTES, dict_size=128 << 10, min_match=4
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(text), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(text[start : start + _CHUNK_BYTES])) for start in starts
    )


def _find_best_compressor(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each text's best compressor (-1 if none) and its margin over the runner-up."""
    best_idx = np.full(len(texts), -1)
    margin = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if compressors and has_letters.any():
        normalized = (
            _normalize_texts(texts.filter(has_letters))
            .cast(pa.large_binary())
            .to_pylist()
        )
        sizes = np.array(
            [
                [_compressed_size(b" " + text, compressor) for text in normalized]
                for compressor in compressors
            ]
        )
        best_idx[has_letters] = sizes.argmin(axis=0)
        sizes.sort(axis=0)
        margin[has_letters] = 1 - sizes[0] / sizes[1] if len(compressors) > 1 else 1
    return best_idx, margin


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag predictions whose margin is too small to be reliable."""
    documents = read_table(spark, data_dir, "documents")
    dictionaries = train_dictionaries(
        documents.filter(assign_fold(FOLDS) != HELD_OUT_FOLD)
    )
    texts = ensure_parallelism(documents.select("doc_id", "text"))
    predictions = texts.select(
        "doc_id", identify_language(col("text"), dictionaries).alias("guess")
    )
    return predictions.select(
        "doc_id",
        assign_fold(FOLDS).eqNullSafe(HELD_OUT_FOLD).alias("held_out"),
        col("guess.closest").alias("lang_pred"),
        col("guess.confidence").alias("score"),
        (col("guess.language") == UNDETERMINED).alias("rejected"),
    )
