"""Pre-aggregated silver inputs for the gold reports: distinct rows with their multiplicity in ``copies``.

The silver joins fan out on duplicate ids: n copies of a site produce n^4 connector rows. Reports that only
need counts multiply the multiplicities instead of materializing those rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl2

from plugatlas.functions.equipment import (
    format_connector_id,
    count_connectors_with_id,
    try_cast_int,
)
from plugatlas.operators.records import (
    connection_list,
    explode_connections,
    explode_connectors,
)
from plugatlas.plans.medallion.silver import build_locations
from plugatlas.storage.scratch import materialize

# Products of counts can overflow 64 bits even when the mean computed from them does not.
_COUNT_TYPE = "decimal(38,0)"


def count_locations(bronze: DataFrame) -> DataFrame:
    """Return the location rows with ``copies`` set to 1, since they have no join fan-out."""
    return build_locations(bronze, None).drop("timezone").withColumn("copies", lit(1))


def count_connections(bronze: DataFrame, *extra_fields: str) -> DataFrame:
    """Materialize one row per connection of each distinct record, with its ``records`` and ``evses`` row counts.

    Records that share an id must be exact duplicates.
    """
    connection_array = connection_list(
        ["connection_id", "connectors", "power_kw", "power_type", *extra_fields]
    )
    record_counts = bronze.groupBy("id", connection_array.alias("connection_list")).agg(
        count("*").alias("records")
    )
    location_id = try_cast_int(col("id"))
    connections = explode_connections(record_counts).withColumns(
        {
            "location_id": location_id,
            "evse_id": try_cast_int(col("connection_id")),
            "evses": col("records") * nvl2(location_id, "records", lit(1)),
        }
    )
    return materialize(connections.drop("id", "connection_id", "connection_no"))


def count_evses(connections: DataFrame) -> DataFrame:
    null_cols = (
        lit(None).cast("string").alias(name) for name in ("manufacturer", "model")
    )
    return connections.select(
        "evse_id", "location_id", *null_cols, col("evses").alias("copies")
    )


def count_connector_rows(connections: DataFrame) -> DataFrame:
    """Count connector rows per connection and power type, in total (``copies``) and with an id (``identified``)."""
    copies = col("copies")
    connectors = col("connectors")
    counts = {
        "copies": copies * connectors,
        "identified": copies * count_connectors_with_id(col("evse_id"), connectors),
    }
    return (
        _with_join_multiplicity(connections)
        .withColumns(counts)
        .select("evse_id", "power_kw", "power_type", *counts)
    )


def count_each_connector(connections: DataFrame) -> DataFrame:
    """Return the id and ``copies`` per connector and power type. Requires a ``connector_type`` column."""
    connector_id = try_cast_int(
        format_connector_id(col("evse_id"), col("unit_no"))
    ).alias("connector_id")
    output_cols = ("evse_id", "connector_type", "power_type", "power_kw", "copies")
    return explode_connectors(_with_join_multiplicity(connections)).select(
        connector_id, *output_cols
    )


def _with_join_multiplicity(connections: DataFrame) -> DataFrame:
    """Filter to connections with connectors and add ``copies``, each connector's fan-out in the silver joins.

    A connector appears once per pair of connection and EVSE rows sharing its connection id, and takes the
    matched connection's power type. Without a valid id it appears once, with a null power type.
    """
    with_id = connections.filter(col("evse_id").isNotNull())
    evse_count = F.sum(F.sum("evses")).over(Window.partitionBy("evse_id"))
    fanout = with_id.groupBy("evse_id", "power_type").agg(
        (F.sum("records").cast(_COUNT_TYPE) * evse_count).alias("matches")
    )
    joined = (
        connections.filter(col("connectors") > 0)
        .drop("power_type")
        .join(fanout, "evse_id", "left")
    )
    return joined.withColumn("copies", col("records") * coalesce("matches", lit(1)))
