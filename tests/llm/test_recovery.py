"""Check that results are recomputed unchanged after an executor's shuffle files and cached blocks are lost."""

import pytest
from pyspark.sql import SparkSession

from plugatlas.llm.embedding_dedup import embedding_duplicates
from plugatlas.llm.language import document_languages
from plugatlas.llm.line_templates import documents_without_boilerplate
from plugatlas.llm.mixing import source_mixture
from plugatlas.llm.packing import packed_pieces
from plugatlas.llm.quality import document_quality
from plugatlas.llm.secret_scan import document_secrets
from plugatlas.llm.sharding import document_shards
from plugatlas.llm.simhash import near_duplicate_documents
from plugatlas.llm.top_k import embedding_neighbours

QUERIES = [
    document_quality,
    source_mixture,
    document_secrets,
    embedding_neighbours,
    documents_without_boilerplate,
    embedding_duplicates,
    document_languages,
    document_shards,
    near_duplicate_documents,
    packed_pieces,
]


def simulate_executor_storage_loss(spark: SparkSession) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_unchanged_after_executor_storage_loss(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    expected = sorted(result_df.collect())
    simulate_executor_storage_loss(spark)
    assert expected and sorted(result_df.collect()) == expected
