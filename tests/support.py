"""Test helpers for comparing Spark results with DuckDB and temporarily overriding session config."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from plugatlas.cross_checks import build_cross_check_sql


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query(
    data_dir: str | Path, check_name: str, sql: str = "FROM result"
) -> list[dict]:
    """Run SQL with the named cross-check query available as the ``result`` CTE and return the rows."""
    return run_sql(
        data_dir, f"WITH result AS ({build_cross_check_sql(check_name)}) {sql}"
    ).to_pylist()


def assert_matches_sql(df: DataFrame, check_name: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named cross-check query, ignoring row order."""
    actual = _strip_time_zones(df.toArrow())
    expected = _strip_time_zones(run_sql(data_dir, build_cross_check_sql(check_name)))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [(column, "ascending") for column in actual.schema.names]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect a small DataFrame and return the total number of shuffle records written by its plan."""

    def count_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        record_count = metric.get().value() if metric.isDefined() else 0
        return record_count + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
        return count_records_written(df._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame checkpointed, written or collected within the block."""
    plans = []

    def patch_method(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(instance, *args):
            plans.append(physical_plan(get_df(instance)))
            return original_method(instance, *args)

        patch.setattr(cls, method_name, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("checkpoint", "collect"):
            patch_method(ClassicDataFrame, method_name, lambda df: df)
        for method_name in ("parquet", "save"):
            patch_method(DataFrameWriter, method_name, lambda writer: writer._df)
        yield plans


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
