"""Flatten nested site records into site, connection and connector rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    explode,
    least,
    lit,
    min_by,
    posexplode_outer,
    sequence,
)

from plugatlas.functions import equipment
from plugatlas.functions.sphere import has_valid_coordinates
from plugatlas.sizing import repartition_evenly

# Column aliases for the nested fields of a site record.
SITE_FIELDS = {
    "site_id": "id",
    "address_line": "addressinfo.addressline1",
    "town": "addressinfo.town",
    "state": "addressinfo.stateorprovince",
    "postcode": "addressinfo.postcode",
    "latitude": "addressinfo.latitude",
    "longitude": "addressinfo.longitude",
    "country_code": "addressinfo.country.isocode",
    "operator": "operatorinfo.title",
}

COORDINATE_COLUMNS = ["latitude", "longitude"]

# Maps each connection column to its source field and optional decoder.
CONNECTION_FIELDS = {
    "connection_id": ("id", None),
    "connectors": ("quantity", equipment.connector_count),
    "connector_standard": ("connectiontype.formalname", None),
    "connector_type": ("connectiontype.title", None),
    "power_type": ("currenttype.title", equipment.power_type),
    "phase": ("currenttypeid", equipment.phase_count),
    "power_kw": ("powerkw", equipment.rated_kw),
}

_NUMBERS_PER_BLOCK = 10_000


def site_columns(*col_names: str, **derived_cols: Column) -> list[Column]:
    """Resolve site record columns by field name or alias, and append the derived columns."""
    named_cols = {name: col(SITE_FIELDS.get(name, name)) for name in col_names}
    return [
        column.alias(name) for name, column in {**named_cols, **derived_cols}.items()
    ]


def distinct_sites(
    records: DataFrame, *col_names: str, **derived_cols: Column
) -> DataFrame:
    """Return ``site_id`` and the given columns once per site, or per site and snapshot if ``snapshot_at`` is included.

    Records with the same id are duplicates, so the columns are projected before deduplicating. Only narrow rows
    are shuffled, and each task drops its local duplicates before the shuffle.
    """
    return records.select(
        *site_columns("site_id", *col_names, **derived_cols)
    ).distinct()


def distinct_sites_with_coordinates(
    records: DataFrame, *col_names: str, **derived_cols: Column
) -> DataFrame:
    """Like ``distinct_sites``, but keep only sites with valid coordinates and include the coordinate columns."""
    valid_records = records.filter(
        has_valid_coordinates(col("addressinfo.latitude"), col("addressinfo.longitude"))
    )
    return distinct_sites(
        valid_records, "latitude", "longitude", *col_names, **derived_cols
    )


def connection_list(fields: Sequence[str]) -> Column:
    """Project a record's connections to the source fields needed for ``fields``, so the scan can prune the rest."""
    paths = {name: CONNECTION_FIELDS.get(name, (name, None))[0] for name in fields}
    return arrays_zip(
        *(col(f"connections.{path}").alias(name) for name, path in paths.items())
    )


def explode_connections(sites: DataFrame) -> DataFrame:
    """Explode the ``connection_list`` column into rows with a 1-based ``connection_no`` and decoded fields."""
    site_cols = [name for name in sites.columns if name != "connection_list"]
    exploded = sites.select(
        *site_cols, posexplode_outer("connection_list").alias("_place", "_connection")
    )
    fields = []
    for name in exploded.schema["_connection"].dataType.names:
        raw_value = col("_connection")[name]
        decode = CONNECTION_FIELDS.get(name, (name, None))[1]
        fields.append((decode(raw_value) if decode else raw_value).alias(name))
    # An inner explode would make Spark evaluate the array two more times to filter out empty arrays.
    connections = exploded.filter(col("_place").isNotNull())
    return connections.select(
        *site_cols, (col("_place") + 1).alias("connection_no"), *fields
    )


def all_connections(
    records: DataFrame, fields: Sequence[str], *col_names: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per connection with ``site_id`` and the given site columns, keeping duplicate records."""
    columns = site_columns(
        "site_id", *col_names, **derived_cols, connection_list=connection_list(fields)
    )
    return explode_connections(records.select(*columns))


def distinct_connections(
    records: DataFrame, fields: Sequence[str], *col_names: str, **derived_cols: Column
) -> DataFrame:
    """Like ``all_connections``, but deduplicate the site records first."""
    sites = distinct_sites(
        records, *col_names, **derived_cols, connection_list=connection_list(fields)
    )
    return explode_connections(sites)


def deduplicate_connections_by_id(
    records: DataFrame, fields: Sequence[str], *col_names: str
) -> DataFrame:
    """Return one row per site and connection id, keeping the first occurrence in the array and dropping null ids."""
    dedup_keys = ["site_id", *col_names, "connection_id"]
    return (
        all_connections(records, ["connection_id", *fields], *col_names)
        .filter(col("connection_id").isNotNull())
        .groupBy(*dedup_keys)
        .agg(*(min_by(name, "connection_no").alias(name) for name in fields))
    )


def count_connectors(connections: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count ``connectors`` and their distinct ``sites`` for each group with at least one connector."""
    return (
        connections.filter(col("connectors") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("connectors").alias("connectors"),
            count_distinct("site_id").alias("sites"),
        )
    )


def repeat_rows(
    df: DataFrame, repeat_count: Column, index_col: str, across_tasks: bool = False
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, adding a 1-based index in ``index_col``.

    Indexes are generated in blocks so that a large count cannot exhaust a task's memory. With ``across_tasks``,
    the blocks are repartitioned first, so one row's copies are generated by multiple tasks.
    """
    blocks = df.filter(repeat_count > 0).withColumn(
        "_first", explode(sequence(lit(1), repeat_count, lit(_NUMBERS_PER_BLOCK)))
    )
    blocks = repartition_evenly(blocks) if across_tasks else blocks
    block_end = least(col("_first") + (_NUMBERS_PER_BLOCK - 1), repeat_count)
    return blocks.withColumn(index_col, explode(sequence("_first", block_end))).drop(
        "_first"
    )


def repeat_rows_distributed(
    df: DataFrame, repeat_count: Column, in_place: int = 0
) -> DataFrame:
    """Repeat each row ``repeat_count`` times, distributing large counts across tasks.

    Rows with at most ``in_place`` repeats are expanded without a shuffle. Splitting them out takes a second pass
    over ``df``, which is worthwhile if the rows are wide and the count is known before the wide columns are added.
    """
    if in_place:
        local_copies = repeat_rows(
            df.filter(repeat_count <= in_place), repeat_count, "_copy_no"
        ).drop("_copy_no")
        return local_copies.unionByName(
            repeat_rows_distributed(df.filter(repeat_count > in_place), repeat_count)
        )
    return repeat_rows(df, repeat_count, "_copy_no", across_tasks=True).drop("_copy_no")


def explode_connectors(connections: DataFrame) -> DataFrame:
    """Return one row per connector, replacing the ``connectors`` count with a 1-based ``unit_no``."""
    connectors = repeat_rows(connections, col("connectors"), "unit_no")
    return connectors.withColumn("unit_no", col("unit_no").cast("int")).drop(
        "connectors"
    )
