"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Its result is written to
shared storage and read back, so losing an executor never triggers recomputation of an earlier stage.

All stages except the last return only the ``documents`` columns. See the docstring of each stage's operator for
how it handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plugatlas.llm.corpus import DOCUMENT_COLUMNS, read_table
from plugatlas.llm.line_templates import drop_recurring_lines
from plugatlas.llm.mixing import cyclic_weights, mix_sources
from plugatlas.llm.packing import explode_pieces, pack_documents
from plugatlas.llm.quality import filter_by_quality, train_quality_model
from plugatlas.llm.simhash import drop_near_duplicates
from plugatlas.storage.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    return filter_by_quality(
        docs.select(*DOCUMENT_COLUMNS), train_quality_model(spark, sf_dir)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines and recompute ``n_chars``. All rows are kept, even if their text becomes empty.

    The first document matching a line template keeps that line. Otherwise a group of duplicate documents would
    lose all its text here, before the next stage could keep one copy.
    """
    cleaned_df = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match cyclic source weights of 1, 2, 3. Copies keep the original id."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences and return each segment with its ids."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the materialized output of the last stage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
