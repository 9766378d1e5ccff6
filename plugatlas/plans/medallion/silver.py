"""Silver layer: site, equipment (EVSE) and connector tables.

The tables are joined on registry ids without deduplication. Duplicate ids therefore fan out in every join,
and ids that overflow 32 bits never match. The audits in ``plans.quality`` report these cases; use
``build_inventory`` for a connector table that avoids both.

Duplicates are pre-aggregated into counts before each join, then expanded across all tasks afterwards.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from plugatlas.functions.addresses import full_address
from plugatlas.functions.equipment import format_connector_id, try_cast_int
from plugatlas.functions.times import parse_registry_date
from plugatlas.jobs import job
from plugatlas.operators.polygons import ZoneIndex
from plugatlas.operators.records import (
    all_connections,
    connection_list,
    distinct_connections,
    explode_connections,
    explode_connectors,
    repeat_rows_distributed,
    repeat_rows,
)
from plugatlas.plans.medallion.bronze import BRONZE_TABLE, read_current_bronze
from plugatlas.sizing import ensure_parallelism
from plugatlas.sources.datasets import SNAPSHOT, ZONES
from plugatlas.storage.warehouse import Warehouse

LOCATION = "charger_location"
EVSE = "charger_evse"
CONNECTOR = "charger_connector"
INVENTORY = "connector_inventory"

# Bronze columns required to build the three silver tables.
BRONZE_COLUMNS = (
    "id",
    "uuid",
    "created_timestamp",
    "dateplanned",
    "addressinfo",
    "operatorinfo",
    "connections",
    "ingest_timestamp",
)

_AUDIT_TIMESTAMP_COLUMNS = ("created", "modified", "processed")


def build_locations(
    bronze: DataFrame, zones: DataFrame | ZoneIndex | None, source: str = BRONZE_TABLE
) -> DataFrame:
    """Flatten each bronze record into a location row. The time zone is null without ``zones`` (polygons or an index).

    The registry has no commissioning date, status or modification time, so these are set to the planned
    date, "active" and the ingest time respectively.
    """
    address_info = col("addressinfo")
    operator = col("operatorinfo.title")
    if zones is None:
        with_timezone = bronze.withColumn("timezone", _null_column("timezone"))
    else:
        zone_index = zones if isinstance(zones, ZoneIndex) else ZoneIndex(zones)
        with_timezone = zone_index.locate(
            ensure_parallelism(bronze),
            address_info["latitude"],
            address_info["longitude"],
        )
    return with_timezone.select(
        try_cast_int(col("id")).alias("location_id"),
        col("uuid").alias("operator_location_id"),
        col("id").cast("string").alias("source_location_id"),
        lit("PUBLIC").alias("location_type"),
        _null_column("location_sub_type"),
        _null_column("name"),
        address_info["country"]["isocode"].alias("country_code"),
        full_address().alias("address"),
        address_info["town"].alias("city"),
        address_info["stateorprovince"].alias("county"),
        address_info["postcode"].alias("postal_code"),
        address_info["latitude"].alias("latitude"),
        address_info["longitude"].alias("longitude"),
        "timezone",
        lit("active").alias("status"),
        operator.alias("operator"),
        operator.alias("owning_company"),
        lit(source).alias("source"),
        col("created_timestamp").alias("created"),
        col("ingest_timestamp").alias("modified"),
        col("ingest_timestamp").alias("processed"),
        parse_registry_date(col("dateplanned")).alias("commissioned"),
        _null_column("decommissioned", "date"),
    )


def build_evses(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one EVSE row per connection and location matching its site id, regardless of connection quantity."""
    joined = _join_locations(
        bronze, locations, "latitude", "longitude", "commissioned", "decommissioned"
    )
    return explode_connections(
        repeat_rows_distributed(joined, _matches("locations"))
    ).select(
        try_cast_int(col("connection_id")).alias("evse_id"),
        "location_id",
        "source",
        col("connection_id").cast("string").alias("source_evse_id"),
        _null_column("operator_evse_id"),
        _null_column("ocpi_evse_id"),
        col("uuid").alias("chargepoint_id"),
        _null_column("manufacturer"),
        _null_column("model"),
        "latitude",
        "longitude",
        *_AUDIT_TIMESTAMP_COLUMNS,
        "commissioned",
        "decommissioned",
    )


def build_connectors(bronze: DataFrame, evses: DataFrame) -> DataFrame:
    """Build one row per unit of a connection's quantity, for each connection and EVSE sharing its id.

    Both lookups use the same join key, so the connections are shuffled only once. Quantities are expanded
    after the joins.
    """
    return _build_connector_rows(bronze, evses, lit(1))


def _join_locations(
    bronze: DataFrame, locations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join each record's connection ids to distinct locations on site id, with duplicate counts in ``locations``."""
    sites = bronze.select(
        "id", "uuid", connection_list(["connection_id"]).alias("connection_list")
    )
    location_counts = _count_duplicates(
        locations.select(
            "location_id", "source", *_AUDIT_TIMESTAMP_COLUMNS, *extra_columns
        ),
        "locations",
    )
    return sites.join(
        location_counts,
        _salted_join_key(col("id"), "uuid", "connection_list") == col("location_id"),
        "left",
    )


def _build_connector_rows(
    bronze: DataFrame, evses: DataFrame, evse_weight: Column
) -> DataFrame:
    """Build the connector table, counting each row of ``evses`` as ``evse_weight`` rows."""
    plug_fields = ["connector_standard", "connectiontypeid", "connector_type"]
    rating_fields = ["phase", "voltage", "amps", "power_kw"]
    evse_id = try_cast_int(col("connection_id"))
    connections = all_connections(
        bronze, ["connection_id", "connectors", *plug_fields, *rating_fields]
    )
    power_types = all_connections(bronze, ["connection_id", "power_type"])
    grouped_evses = evses.groupBy(
        col("evse_id").cast("bigint").alias("key"), "source", *_AUDIT_TIMESTAMP_COLUMNS
    )
    joined = (
        connections.withColumn(
            "key", _salted_join_key(col("connection_id"), "site_id", "connection_no")
        )
        .join(
            _count_duplicates(
                power_types.select(evse_id.cast("bigint").alias("key"), "power_type"),
                "twins",
            ),
            "key",
            "left",
        )
        .join(grouped_evses.agg(F.sum(evse_weight).alias("evses")), "key", "left")
    )
    repeat_count = col("connectors") * _matches("twins") * _matches("evses")
    unit_no = (col("row_no") - 1) % col("connectors") + 1
    return repeat_rows(joined, repeat_count, "row_no", across_tasks=True).select(
        try_cast_int(format_connector_id(col("connection_id"), unit_no)).alias(
            "connector_id"
        ),
        evse_id.alias("evse_id"),
        "source",
        col("connector_standard").alias("source_connector_id"),
        _null_column("operator_connector_id"),
        col("connectiontypeid").cast("string").alias("ocpi_connector_id"),
        "connector_type",
        "power_type",
        "phase",
        try_cast_int(col("voltage")).alias("voltage"),
        try_cast_int(col("amps")).alias("amperage"),
        "power_kw",
        *_AUDIT_TIMESTAMP_COLUMNS,
    )


# Each builder takes bronze and the previous stage's output; the first takes the zone polygons instead.
SILVER_STAGES = {
    LOCATION: build_locations,
    EVSE: build_evses,
    CONNECTOR: build_connectors,
}


def replace_silver(warehouse: Warehouse, bronze: DataFrame, zones: DataFrame) -> None:
    """Overwrite and publish the three silver tables, building each from the previous stage's stored output."""
    upstream = zones
    for name, build in SILVER_STAGES.items():
        warehouse.replace(name, build(bronze, upstream))
        upstream = warehouse.read_path(name)


def build_inventory(records: DataFrame) -> DataFrame:
    """Build a deduplicated connector table keyed by site id, connection position and unit number."""
    attribute_fields = ["connector_type", "power_type", "phase", "power_kw"]
    fields = ["connection_id", "connectors", *attribute_fields]
    connectors = explode_connectors(
        distinct_connections(records, fields, "state", "operator")
    )
    key_columns = ["site_id", "connection_no", "unit_no"]
    return connectors.select(
        *key_columns, "connection_id", "state", "operator", *attribute_fields
    )


def _null_column(name: str, data_type: str = "string") -> Column:
    """Return a typed null for a silver column that this registry does not populate."""
    return lit(None).cast(data_type).alias(name)


def _count_duplicates(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias(count_column))


def _matches(count_column: str) -> Column:
    """Return the fan-out of a left join to pre-aggregated rows: the match count, or 1 if unmatched."""
    return coalesce(count_column, lit(1))


def _salted_join_key(id_column: Column, *salt_columns: str) -> Column:
    """Return the id as a join key, replacing nulls with salted, non-matching values to avoid skew."""
    return coalesce(id_column, F.hash(*salt_columns) + lit(1 << 40))


@job
def charger_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver site table, with parsed dates and time zones."""
    locations = build_locations(
        read_current_bronze(spark, data_dir), ZONES.read(spark, data_dir)
    )
    return Warehouse.scratch(spark).replace(LOCATION, locations)


@job
def charger_evse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver EVSE table, with coordinates and dates from the site table."""
    bronze = read_current_bronze(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        EVSE, build_evses(bronze, build_locations(bronze, None))
    )


@job
def charger_connector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver connector table, with plug, current, phase and power decoded."""
    bronze = read_current_bronze(spark, data_dir)
    # This job does not write the EVSE table, so duplicate EVSE rows are counted rather than expanded.
    connections = explode_connections(
        _join_locations(bronze, build_locations(bronze, None))
    )
    evses = connections.withColumn("evse_id", try_cast_int(col("connection_id")))
    return Warehouse.scratch(spark).replace(
        CONNECTOR, _build_connector_rows(bronze, evses, _matches("locations"))
    )


@job
def connector_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a connector table free of duplicate-id fan-out and id overflow."""
    return Warehouse.scratch(spark).replace(
        INVENTORY, build_inventory(SNAPSHOT.read(spark, data_dir))
    )
