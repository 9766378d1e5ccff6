import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from plugatlas import sizing
from plugatlas.llm.corpus import DOCUMENT_COLUMNS, read_table
from plugatlas.llm.mixing import source_mixture
from plugatlas.llm.secret_scan import document_secrets
from plugatlas.llm.sharding import document_shards
from plugatlas.operators import skew
from tests.llm.made_up import documents, generate_text
from tests.support import physical_plan, recorded_plans, rows, settings


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    docs_df = read_table(spark, sample_dir, "documents")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, stripped, deduped, mixed, pieces = results

    def count_ids(records):
        return Counter(row.doc_id for row in records)

    def max_line_frequency(records):
        return max(
            Counter(
                line for row in records for line in set(row.text.split("\n")) if line
            ).values()
        )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    filtered_counts = count_ids(filtered)
    assert sum(
        filtered_counts[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.98 * len(labels)
    assert count_ids(stripped) == filtered_counts and max_line_frequency(
        stripped
    ) <= 2 < max_line_frequency(filtered)
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert set(deduped) < set(stripped) and len({row.text for row in deduped}) == len(
        deduped
    ) > 0.85 * len(filtered)
    assert set(mixed) < set(deduped) and max(count_ids(mixed).values()) in (2, 3)
    assert count_ids(piece for piece in pieces if piece.start == 0) == count_ids(mixed)
    assert rows(corpus_pipeline.run(spark, sample_dir)) == sorted(map(tuple, pieces))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, sample_dir, odd_documents, no_documents, name, stage
):
    result_df = stage(spark, odd_documents, sample_dir)
    assert result_df.collect() and (
        name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    )
    assert not stage(spark, no_documents, sample_dir).collect()


@pytest.mark.parametrize("query", [source_mixture, document_secrets, document_shards])
def test_expression_only_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query
):
    with recorded_plans() as plans:
        plans.append(physical_plan(query(spark, sample_dir)))
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", "\n".join(plans))


@pytest.mark.parametrize("name", ["line_dedup", "simhash_near_dedup", "source_mixing"])
def test_stage_output_is_unchanged_without_broadcast_joins(
    spark, sample_dir, monkeypatch, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = documents(
        spark,
        [
            (n, f"menu\n{generate_text(max(n, 40), 20)}", "en", f"s{n % 4}")
            for n in range(120)
        ],
    )
    expected = rows(stage(spark, docs_df, sample_dir))
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.ansi.enabled": False},
    ):
        assert rows(stage(spark, docs_df, sample_dir)) == expected != rows(docs_df)
