import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.made_up import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture
def odd_documents(spark) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
