"""Incremental loading of the silver tables by diffing successive full snapshots.

A full refresh resets the audit timestamps on every row. An incremental load writes only changed rows, and each row
keeps the ``modified`` and ``processed`` timestamps of the load that inserted it, so consumers can detect new rows.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    zeroifnull,
)

from plugatlas.functions.times import from_micros, timestamp_literal, to_micros
from plugatlas.jobs import job
from plugatlas.operators.polygons import ZoneIndex
from plugatlas.operators.records import repeat_rows_distributed
from plugatlas.operators.summaries import create_literal_df, union_all
from plugatlas.plans.medallion.bronze import with_lineage
from plugatlas.plans.medallion.silver import BRONZE_COLUMNS, SILVER_STAGES
from plugatlas.sources.datasets import HISTORY, ZONES
from plugatlas.storage.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_checkpoints,
)
from plugatlas.storage.tables import Table
from plugatlas.storage.warehouse import Warehouse

LOAD_LOG_TABLE = "silver_loads"

_AUDIT_TIMESTAMP_COLUMNS = ("modified", "processed")
_COUNT_COLUMNS = ("row_count", "rows_added", "rows_removed")
_LOAD_LOG_SCHEMA = "snapshot_at timestamp, table_name string, row_count long, rows_added long, rows_removed long"

# Silver rows have no primary key, so the tables store a hash of all columns except modified and processed.
_ROW_HASH_COLUMN = "row_digest"


class IncrementalSilver:
    """Maintains the three silver tables and their load log in a dedicated warehouse.

    Each table is labelled with its last applied snapshot, so an interrupted load can be retried safely.
    """

    def __init__(self, warehouse: Warehouse, zones: DataFrame):
        self._warehouse, self._zones = warehouse, zones

    @cached_property
    def _zone_index(self) -> ZoneIndex:
        """The zone index. It is shared across loads, so it must be built outside any load's temporary checkpoints."""
        return ZoneIndex(self._zones)

    def load(self, records: DataFrame, snapshot_at: datetime) -> None:
        """Apply a snapshot to the tables. Reloading the latest is a no-op; an older one raises ``ValueError``."""
        load_log = self._warehouse.table(LOAD_LOG_TABLE)
        snapshot_micros = to_micros(snapshot_at)
        tables = {name: self._warehouse.table(name) for name in SILVER_STAGES}
        if any(
            table.labels().get("snapshot", snapshot_micros) > snapshot_micros
            for table in tables.values()
        ):
            raise ValueError(f"The snapshot of {snapshot_at} is older than the tables")
        if load_log.labels().get("snapshot") == snapshot_micros:
            return
        bronze = with_lineage(records, lit(None).cast("string"), snapshot_at)
        upstream = self._zone_index
        with temporary_checkpoints(), ThreadPoolExecutor() as pool:
            bronze = materialize(bronze.select(*BRONZE_COLUMNS))
            merge_futures = []
            for name, build in SILVER_STAGES.items():
                upstream = materialize(build(bronze, upstream))
                if tables[name].labels().get("snapshot") != snapshot_micros:
                    merge_futures.append(
                        pool.submit(
                            _apply_difference, tables[name], upstream, snapshot_at
                        )
                    )
            for future in merge_futures:
                future.result()
        labels_by_table = {name: table.labels() for name, table in tables.items()}
        log_rows = [
            (timestamp_literal(snapshot_at), name, *map(labels.get, _COUNT_COLUMNS))
            for name, labels in labels_by_table.items()
        ]
        load_log.merge(
            create_literal_df(self._warehouse.spark, log_rows, _LOAD_LOG_SCHEMA),
            ["snapshot_at"],
            snapshot=snapshot_micros,
        )

    def read(self, name: str) -> DataFrame:
        """Read a silver table as of the latest load."""
        return self._warehouse.table(name).read().drop(_ROW_HASH_COLUMN)

    def loads(self) -> DataFrame:
        """Return row counts per load and table. ``rows_surviving`` counts the load's inserts that still exist."""
        if self._warehouse.table(LOAD_LOG_TABLE).version() is None:
            return create_literal_df(
                self._warehouse.spark, [], f"{_LOAD_LOG_SCHEMA}, rows_surviving long"
            )
        join_keys = ["snapshot_at", "table_name"]
        load_timestamps = union_all(
            self.read(name).select("modified", lit(name)).toDF(*join_keys)
            for name in SILVER_STAGES
        )
        surviving_counts = load_timestamps.groupBy(*join_keys).agg(
            F.count("*").alias("rows_surviving")
        )
        return (
            self._warehouse.table(LOAD_LOG_TABLE)
            .read()
            .join(surviving_counts, join_keys, "left")
            .fillna({"rows_surviving": 0})
        )


@temporary_checkpoints()
def _apply_difference(table: Table, rows: DataFrame, snapshot_at: datetime) -> None:
    """Sync a table to ``rows``, including duplicates: insert missing rows and delete excess ones, newest first."""
    hashed = rows.withColumn(_ROW_HASH_COLUMN, _row_hash(rows))
    if table.version() is None:
        table.replace(hashed.limit(0), row_count=0)
    source_counts = hashed.groupBy(*hashed.columns).agg(F.count("*").alias("wanted"))
    counts_by_load = table.read().groupBy(_ROW_HASH_COLUMN, "modified").count()
    existing_counts = counts_by_load.groupBy(_ROW_HASH_COLUMN).agg(
        F.sum("count").alias("held"),
        collect_list(struct("modified", "count")).alias("loads"),
    )
    excess_count = col("held") - col("wanted")
    diff, metrics = materialize_with_metrics(
        source_counts.join(existing_counts, _ROW_HASH_COLUMN, "full")
        .fillna({"wanted": 0, "held": 0})
        .filter(excess_count != 0),
        rows_added=zeroifnull(F.sum(greatest(-excess_count, lit(0)))),
        rows_removed=zeroifnull(F.sum(greatest(excess_count, lit(0)))),
    )

    # Allocate each row's required copies to the oldest loads first and the current load last.
    current_load = array(
        struct(
            timestamp_literal(snapshot_at).alias("modified"),
            col("wanted").alias("count"),
        )
    )
    with_loads = diff.withColumn(
        "loads", coalesce(concat("loads", current_load), current_load)
    )
    load_timestamp = col("load.modified")
    earlier_counts = F.filter("loads", lambda load: load["modified"] < load_timestamp)[
        "count"
    ]
    remaining_count = aggregate(
        earlier_counts, col("wanted"), lambda acc, count: acc - count
    )
    allocations = with_loads.withColumn("load", explode("loads")).withColumn(
        "share", least("load.count", remaining_count)
    )
    timestamped = allocations.withColumns(
        dict.fromkeys(_AUDIT_TIMESTAMP_COLUMNS, load_timestamp)
    ).select(*hashed.columns, "wanted", "share")
    changes = repeat_rows_distributed(timestamped, col("share")).unionByName(
        diff.filter("wanted = 0"), allowMissingColumns=True
    )

    row_count = (
        table.labels()["row_count"] + metrics["rows_added"] - metrics["rows_removed"]
    )
    labels = {"snapshot": to_micros(snapshot_at), "row_count": row_count, **metrics}
    table.merge(changes, [_ROW_HASH_COLUMN], removed=col("wanted") == 0, **labels)


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across sessions, normalizing timestamps to microseconds and -0.0 to 0.0."""
    normalizers = {"timestamp": unix_micros, "double": lambda name: col(name) + 0.0}
    values = (
        normalizers.get(dtype, col)(name).alias(name)
        for name, dtype in rows.drop(*_AUDIT_TIMESTAMP_COLUMNS).dtypes
    )
    return unhex(sha2(to_json(struct(*values)), 256))


@job
def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load all archived snapshots into the silver tables and return row counts for each load."""
    history = HISTORY.read(spark, data_dir)
    silver = IncrementalSilver(Warehouse.scratch(spark), ZONES.read(spark, data_dir))
    for (snapshot_micros,) in sorted(
        history.select(unix_micros("snapshot_at")).distinct().collect()
    ):
        snapshot_at = from_micros(snapshot_micros)
        silver.load(
            history.filter(col("snapshot_at") == timestamp_literal(snapshot_at)),
            snapshot_at,
        )
    return silver.loads()
