"""Publish bronze and silver as catalog tables in a chosen format, for consumers that do not use this library."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from plugatlas.jobs import job
from plugatlas.operators.summaries import summarize_each, union_all
from plugatlas.plans.medallion.bronze import (
    BRONZE_TABLE,
    read_current_bronze,
    read_latest_archived_bronze,
)
from plugatlas.plans.medallion.refresh import TABLE_ID_COLUMNS
from plugatlas.plans.medallion.silver import replace_silver
from plugatlas.sources.datasets import ZONES
from plugatlas.storage.scratch import materialize
from plugatlas.storage.warehouse import Warehouse


def replace_tables(warehouse: Warehouse, bronze: DataFrame, zones: DataFrame) -> None:
    """Overwrite and publish bronze, then each silver table, reading upstream tables from their published paths."""
    warehouse.replace(BRONZE_TABLE, bronze)
    replace_silver(warehouse, warehouse.read_path(BRONZE_TABLE), zones)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return catalog metadata for the four tables, with their row counts when read by name and by path."""
    spark = warehouse.spark

    def build_aggregates(name: str) -> dict:
        details = spark.sql(
            f"DESCRIBE TABLE EXTENDED {warehouse.sql_name(name)}"
        ).collect()
        provider = next(row.data_type for row in details if row.col_name == "Provider")
        return {
            "table_format": lit(provider.lower()),
            "is_view": lit(
                spark.catalog.getTable(warehouse.sql_name(name)).tableType == "VIEW"
            ),
            "rows_by_name": lit(warehouse.read(name).count()).cast("bigint"),
            "rows_by_path": count("*"),
            "distinct_ids": count_distinct(TABLE_ID_COLUMNS[name]),
        }

    return summarize_each(
        {name: warehouse.read_path(name) for name in TABLE_ID_COLUMNS},
        "table_name",
        build_aggregates,
    )


@job
def warehouse_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet and ORC catalog tables twice each, counting their rows by name and by path after each load."""
    zones, reports = ZONES.read(spark, data_dir), []
    for table_format in ("parquet", "orc"):
        warehouse = Warehouse.scratch(
            spark, f"charging_{table_format}_{uuid.uuid4().hex}", table_format
        )
        for load_no, bronze in enumerate(
            [
                read_latest_archived_bronze(spark, data_dir),
                read_current_bronze(spark, data_dir),
            ],
            1,
        ):
            replace_tables(warehouse, bronze, zones)
            reports.append(
                materialize(describe_tables(warehouse)).withColumn(
                    "load_no", lit(load_no)
                )
            )
    key_cols = ("table_format", "load_no", "table_name")
    return union_all(reports).select(
        *key_cols, "is_view", "rows_by_name", "rows_by_path", "distinct_ids"
    )
