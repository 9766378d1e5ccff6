"""Corpus table access and definitions shared by the operators.

Documents have an integer ``doc_id`` and a ``text``. Embeddings have an integer ``vec_id`` and an ``embedding``.
Operators read only the columns they reference, so additional columns can have any name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Seeded hashes are integers in [0, HASH_RANGE).
HASH_RANGE = 1 << 53


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build a non-null join key that matches only rows with the same id and text."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("document")


def row_struct() -> Column:
    """Wrap all columns in a struct named ``row`` to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def assign_fold(num_folds: int) -> Column:
    """Assign a document to a fold for train/holdout splits. Return null if its id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def uniform_hash(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys uniformly into ``[0, HASH_RANGE)``. The result is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample of at most ``limit`` rows, or all rows if they fit within the limit.

    Rows are prefiltered by hash before sorting, so the sort cost does not grow with the table size.
    """
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    key_hash = uniform_hash(seed, key)
    return (
        df.filter(key_hash < int(fraction * HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(limit)
    )
