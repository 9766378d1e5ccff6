"""Manage a warehouse directory of tables and register them in the SQL catalog."""

import hashlib
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from plugatlas.storage.files import Location
from plugatlas.storage.scratch import scratch_folder
from plugatlas.storage.tables import Table

# Catalog table property that stores a hash of the table's schema, format and location.
_LAYOUT_KEY = "plugatlas.layout"


class Warehouse:
    """A collection of tables that share a root directory and file ``format``.

    A published table is the plain directory ``<folder>/<name>``, which any reader of the format can load. Older
    and uncommitted versions are kept under ``_store``. If ``database`` is set, tables are registered as external
    tables in the session catalog, and so in the metastore if there is one. Otherwise they are temporary views.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.database = database
        self.format = format
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {self._sql_path('_database')}"
            )

    @classmethod
    def scratch(
        cls, spark: SparkSession, database: str | None = None, format: str = "parquet"
    ) -> "Warehouse":
        """Create an empty warehouse under the shared directory."""
        return cls(spark, scratch_folder(spark, "warehouse"), database, format)

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/_store/{name}",
            self.format,
            published_at=f"{self.folder}/{name}",
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted SQL identifier of a table or view, qualified with the database if one is set."""
        return (
            f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"
            if self.database
            else _quote_identifier(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a published table or view by name."""
        return self.spark.table(self.sql_name(name))

    def read_path(self, name: str) -> DataFrame:
        """Read a published table directly from its path, bypassing the catalog."""
        return self.spark.read.format(self.format).load(f"{self.folder}/{name}")

    def replace(self, name: str, rows: DataFrame, **labels: Any) -> DataFrame:
        """Overwrite a table with ``rows``, publish it and read it back by name."""
        self.table(name).replace(rows, **labels)
        self.publish_table(name)
        return self.read(name)

    def publish_table(self, name: str, version_number: int | None = None) -> None:
        """Publish a version (latest by default) to the table's path and register it in the catalog."""
        table = self.table(name)
        version = table.publish(version_number)
        df = table.read(version.number)
        if self.database:
            self._register(
                name,
                f"({df.schema.toDDL()}) USING {version.format} LOCATION {self._sql_path(name)}",
            )
        else:
            df.createOrReplaceTempView(name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. Only the SQL text is stored, so it reflects changes to the underlying tables."""
        view_type = "VIEW" if self.database else "TEMPORARY VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self.sql_name(name)} AS {query}"
        )

    def _register(self, name: str, layout_ddl: str) -> None:
        """Register an external table, preserving an existing entry and its grants unless the layout has changed."""
        sql = self.spark.sql
        table = self.sql_name(name)
        digest = hashlib.sha256(layout_ddl.encode()).hexdigest()
        if self.spark.catalog.tableExists(table):
            stored_digest = dict(sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
                _LAYOUT_KEY
            )
            if stored_digest is None:
                raise ValueError(
                    f"{table} exists and was not registered by this library; drop or rename it first"
                )
            # Dropping an external table does not delete its data files.
            sql(f"{'REFRESH' if stored_digest == digest else 'DROP'} TABLE {table}")
        sql(
            f"CREATE TABLE IF NOT EXISTS {table} {layout_ddl} TBLPROPERTIES ('{_LAYOUT_KEY}' = '{digest}')"
        )

    def _sql_path(self, name: str) -> str:
        path = Location(self.spark, f"{self.folder}/{name}").full_name()
        return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
