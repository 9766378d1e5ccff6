"""Gold layer: reporting views over the silver tables.

The views are defined in SQL so that they pick up new data when the underlying tables are replaced. Each query
weights its input rows by a ``copies`` column. The weight is 1 for stored tables; standalone report jobs get
pre-aggregated rows from ``counted`` and skip building the silver tables.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from plugatlas.functions.equipment import SPEED_BAND_SQL
from plugatlas.jobs import job
from plugatlas.operators.records import repeat_rows_distributed
from plugatlas.operators.summaries import summarize_each
from plugatlas.plans.medallion import counted
from plugatlas.plans.medallion.bronze import (
    read_current_bronze,
    read_latest_archived_bronze,
)
from plugatlas.plans.medallion.silver import (
    CONNECTOR,
    EVSE,
    LOCATION,
    SILVER_STAGES,
    replace_silver,
)
from plugatlas.sources.datasets import ZONES
from plugatlas.storage.scratch import materialize
from plugatlas.storage.warehouse import Warehouse

# Maximum copies of a master row to generate within the join task. Only larger counts justify a shuffle.
_COPIES_IN_PLACE = 1_000

_MASTER_COLUMNS = """
    location_id, operator_location_id, location_type, location_sub_type, name AS location_name,
    country_code, city, county, postal_code, latitude, longitude, status, operator, owning_company,
    evse_id, manufacturer, model, connector_id, connector_type, power_type, power_kw,
    commissioned, decommissioned
"""

_MASTER_JOIN = """
    (SELECT evse_id, location_id, manufacturer, model, copies FROM {charger_evse}) evse
    JOIN {charger_connector} connector USING (evse_id)
    JOIN {charger_location} site USING (location_id)
"""

MASTER_INFO_VIEW = f"SELECT {_MASTER_COLUMNS} FROM {_MASTER_JOIN}"

_COUNTED_MASTER_INFO_SQL = f"""
SELECT {_MASTER_COLUMNS}, CAST(connector.copies * evse.copies * site.copies AS BIGINT) AS copies FROM {_MASTER_JOIN}
"""

COUNT_BY_STATE_VIEW = """
WITH per_evse AS (
    SELECT evse_id, power_type, sum(identified) AS chargers FROM {charger_connector} GROUP BY ALL
)
SELECT county AS state, power_type, try_cast(sum(chargers * evse.copies * site.copies) AS BIGINT) AS charger_count
FROM per_evse JOIN {charger_evse} evse USING (evse_id) JOIN {charger_location} site USING (location_id)
GROUP BY ALL
"""

POWER_DISTRIBUTION_VIEW = f"""
SELECT {SPEED_BAND_SQL} AS charging_speed, try_cast(sum(identified) AS BIGINT) AS charger_count
FROM {{charger_connector}}
GROUP BY ALL
"""

STATIONS_OVER_TIME_VIEW = """
SELECT commissioned, sum(nvl2(location_id, copies, 0)) AS stations_commissioned
FROM {charger_location}
WHERE commissioned IS NOT NULL
GROUP BY ALL
ORDER BY commissioned
"""

KEY_METRICS_VIEW = """
WITH per_evse AS (
    SELECT evse_id, sum(power_kw * copies) AS kw, sum(nvl2(power_kw, copies, 0)) AS rated
    FROM {charger_connector}
    GROUP BY ALL
), per_site AS (
    SELECT location_id, sum(kw * copies) AS kw, sum(rated * copies) AS rated
    FROM per_evse JOIN {charger_evse} USING (evse_id)
    GROUP BY ALL
)
SELECT count(DISTINCT location_id) AS total_charging_stations,
       CAST(try_divide(sum(kw * copies), sum(rated * copies)) AS DECIMAL(11, 6)) AS average_connector_power,
       count(DISTINCT operator) AS unique_operators
FROM per_site JOIN {charger_location} USING (location_id)
"""

GOLD_VIEWS = {
    "charger_master_info": MASTER_INFO_VIEW,
    "charger_count_by_state": COUNT_BY_STATE_VIEW,
    "charger_power_distribution": POWER_DISTRIBUTION_VIEW,
    "charging_stations_over_time": STATIONS_OVER_TIME_VIEW,
    "key_metrics": KEY_METRICS_VIEW,
}


def publish_gold(warehouse: Warehouse, views: Iterable[str] = GOLD_VIEWS) -> None:
    """Create or replace gold views over the warehouse's published silver tables."""
    weight_exprs = dict.fromkeys(SILVER_STAGES, "1 AS copies")
    weight_exprs[CONNECTOR] += ", nvl2(connector_id, 1, 0) AS identified"
    subqueries = {
        name: f"(SELECT *, {weight_exprs[name]} FROM {warehouse.sql_name(name)})"
        for name in SILVER_STAGES
    }
    for view in views:
        warehouse.publish_view(view, GOLD_VIEWS[view].format(**subqueries))


def count_connectors_by_power(connectors: DataFrame) -> DataFrame:
    """Count connectors per power rating, including null, from the pre-aggregated connector table."""
    return connectors.groupBy("power_kw").agg(
        F.sum("copies").try_cast("bigint").alias("connector_count")
    )


def _run_query(
    spark: SparkSession, query: str, silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query over pre-aggregated tables, passing them as arguments to avoid shadowing session tables."""
    return spark.sql(
        query, **{name: df for name, df in silver.items() if f"{{{name}}}" in query}
    )


def _publish_view(view: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def _build_gold_aggregate(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    bronze = read_current_bronze(spark, data_dir)
    connections = counted.count_connections(bronze)
    silver = {
        LOCATION: counted.count_locations(bronze),
        EVSE: counted.count_evses(connections),
        CONNECTOR: counted.count_connector_rows(connections),
    }
    return _publish_view(view, _run_query(spark, GOLD_VIEWS[view], silver))


@job
def charger_master_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the denormalized gold view of connectors joined to their EVSEs and sites."""
    bronze = read_current_bronze(spark, data_dir)
    connections = counted.count_connections(bronze, "connector_type")
    silver = {
        LOCATION: counted.count_locations(bronze),
        EVSE: counted.count_evses(connections),
        CONNECTOR: counted.count_each_connector(connections),
    }
    master_info = repeat_rows_distributed(
        _run_query(spark, _COUNTED_MASTER_INFO_SQL, silver),
        col("copies"),
        in_place=_COPIES_IN_PLACE,
    )
    return _publish_view("charger_master_info", master_info.drop("copies"))


@job
def charger_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold view of connector counts by power type and state. State names are not normalized."""
    return _build_gold_aggregate(spark, data_dir, "charger_count_by_state")


@job
def charger_power_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold view of connector counts by charging-speed band."""
    return _build_gold_aggregate(spark, data_dir, "charger_power_distribution")


@job
def charging_stations_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold view of site counts by commissioning date, sorted by date."""
    locations = counted.count_locations(read_current_bronze(spark, data_dir))
    return _publish_view(
        "charging_stations_over_time",
        _run_query(spark, STATIONS_OVER_TIME_VIEW, {LOCATION: locations}),
    )


@job
def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold view of key metrics: station count, mean connector power and operator count."""
    return _build_gold_aggregate(spark, data_dir, "key_metrics")


@job
def power_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count for each power rating in the connector table."""
    return count_connectors_by_power(
        counted.count_connector_rows(
            counted.count_connections(read_current_bronze(spark, data_dir))
        )
    )


@job
def gold_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all gold views on the latest archived snapshot, load the current one and compare row counts."""
    warehouse = Warehouse.scratch(spark)
    zones = ZONES.read(spark, data_dir)

    def get_view_sizes(count_column: str) -> DataFrame:
        views = {view: warehouse.read(view) for view in GOLD_VIEWS}
        return summarize_each(
            views,
            "view_name",
            lambda view: {
                "column_count": lit(len(views[view].columns)),
                count_column: count("*"),
            },
        )

    replace_silver(warehouse, read_latest_archived_bronze(spark, data_dir), zones)
    publish_gold(warehouse)
    sizes_before = materialize(get_view_sizes("rows_before"))
    replace_silver(warehouse, read_current_bronze(spark, data_dir), zones)
    return sizes_before.join(
        get_view_sizes("rows_after"), ["view_name", "column_count"]
    )
