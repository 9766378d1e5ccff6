"""Audit the silver tables' join keys and the row loss or join fan-out they cause."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    transform,
    try_multiply,
    try_sum,
    when,
    zeroifnull,
    zip_with,
)

from plugatlas.functions.addresses import ascii_upper
from plugatlas.functions.equipment import (
    connector_count,
    format_connector_id,
    try_cast_int,
    site_evse_count,
)
from plugatlas.jobs import job
from plugatlas.operators.records import (
    all_connections,
    connection_list,
    distinct_connections,
    distinct_sites,
    explode_connections,
    explode_connectors,
)
from plugatlas.operators.skew import skew_join
from plugatlas.operators.summaries import union_all
from plugatlas.sources.datasets import SNAPSHOT

PIPELINE_STEPS = (
    "bronze_poi",
    "charger_location",
    "sites_with_connections",
    "connections",
    "charger_evse",
    "connector_units",
    "charger_connector",
    "charger_master_info",
)

_CONNECTOR_KEY = ("site_id", "connection_no", "unit_no")


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return duplicate site ids, UUIDs (case-insensitive) and connection ids."""
    values_by_kind = {
        "site_id": array(col("id").cast("string")),
        "uuid": array(ascii_upper(col("uuid"))),
        "connection_id": col("connections.id").cast("array<string>"),
    }
    return (
        records.select(
            "id", *(values.alias(kind) for kind, values in values_by_kind.items())
        )
        .unpivot("id", list(values_by_kind), "key_kind", "key_values")
        .withColumn("key_value", explode("key_values"))
        .filter(col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("id").alias("distinct_sites"),
            F.min("id").alias("first_site_id"),
        )
        .filter(col("occurrences") > 1)
    )


def audit_connector_ids(records: DataFrame) -> DataFrame:
    """Return connectors with an invalid concatenated id, flagged as ``missing``, ``overflow`` or ``collision``."""
    id_text = col("id_text")
    connectors = explode_connectors(
        distinct_connections(records, ["connection_id", "connectors"])
    )
    # To avoid null-key skew, give connectors without an id a surrogate key that cannot match a real id.
    connectors = connectors.withColumn(
        "id_text", format_connector_id(col("connection_id"), col("unit_no"))
    )
    connectors = connectors.withColumn(
        "key", coalesce(id_text, concat_ws(":", *_CONNECTOR_KEY))
    )
    duplicate_keys = (
        connectors.groupBy("key")
        .agg(count("*").alias("sharing"))
        .filter(col("sharing") > 1)
    )
    problem = (
        when(id_text.isNull(), "missing")
        .when(try_cast_int(id_text).isNull(), "overflow")
        .when(col("sharing").isNotNull(), "collision")
    )
    occurrence_count = when(id_text.isNotNull(), coalesce("sharing", lit(1)))
    return (
        skew_join(connectors, duplicate_keys, ["key"], "sharing", "left")
        .withColumns({"problem": problem, "sharing": occurrence_count})
        .filter(col("problem").isNotNull())
        .select(*_CONNECTOR_KEY, "id_text", "problem", "sharing")
    )


def find_unreported_sites(records: DataFrame) -> DataFrame:
    """Return the sites missing from the joined gold reports, each with the first reason that applies.

    A site with no connectors is still reported if it shares a connection id with a connection that has
    connectors. The id lookup is limited to sites with no connectors.
    """
    valid_ids = array_compact(
        transform("connections.id", lambda connection_id: try_cast_int(connection_id))
    )
    yields_connectors = zip_with(
        "connections.id",
        "connections.quantity",
        lambda connection_id, quantity: try_cast_int(connection_id).isNotNull()
        & (connector_count(quantity) > 0),
    )
    reason = (
        when(try_cast_int(col("id")).isNull(), "site_id_overflow")
        .when(zeroifnull(site_evse_count()) == 0, "no_connections")
        .when(size(valid_ids) == 0, "no_usable_connection_id")
        .when(~array_contains(yields_connectors, True), "no_connectors")
    )
    lookup_ids = when(reason == "no_connectors", valid_ids)
    candidate_sites = distinct_sites(
        records.filter(reason.isNotNull()),
        "state",
        "operator",
        reason=reason,
        ids=lookup_ids,
    )
    non_empty_connections = all_connections(
        records, ["connection_id", "connectors"]
    ).filter(col("connectors") > 0)
    matched_sites = candidate_sites.select(
        "site_id", explode("ids").alias("connection_id")
    ).join(non_empty_connections.select("connection_id").distinct(), "connection_id")
    return candidate_sites.join(matched_sites, "site_id", "left_anti").select(
        "site_id", "reason", "state", "operator"
    )


def count_rows_per_step(records: DataFrame) -> DataFrame:
    """Compute the row count after each step from bronze to gold without building the tables.

    Join cardinality per key is the product of the key's counts on both sides. This stays cheap even on input
    that would cause a join explosion, so it can be run before a refresh. Counts that overflow 64 bits are null.
    """
    record_counts = records.agg(
        count("*").alias("bronze_poi"),
        count("*").alias("charger_location"),
        count_if(site_evse_count() > 0).alias("sites_with_connections"),
    )
    has_id = col("evse_id").isNotNull()
    matched_count = _product("units", "listed", "evses")
    reported_count = when(
        has_id & ~col("located_evses").eqNullSafe(0),
        _product(matched_count, "located_evses"),
    )
    connection_counts = _occurrences_per_evse_id(records).agg(
        _sum_or_null_on_overflow("listed").alias("connections"),
        _sum_or_null_on_overflow("evses").alias("charger_evse"),
        _sum_or_null_on_overflow("units").alias("connector_units"),
        _sum_or_null_on_overflow(
            when(has_id, matched_count).otherwise(col("units"))
        ).alias("charger_connector"),
        _sum_or_null_on_overflow(reported_count.otherwise(0)).alias(
            "charger_master_info"
        ),
    )
    counts = union_all(
        wide_df.unpivot([], None, "step_name", "row_count")
        for wide_df in (record_counts, connection_counts)
    )
    return counts.select(
        array_position(lit(list(PIPELINE_STEPS)), col("step_name"))
        .cast("int")
        .alias("step_no"),
        "*",
    )


def _occurrences_per_evse_id(records: DataFrame) -> DataFrame:
    """Count the connections (``listed``), connector units, EVSE rows and EVSE-location join rows per EVSE id."""
    connection_array = connection_list(["connection_id", "connectors"]).alias(
        "connection_list"
    )
    connections = explode_connections(
        records.groupBy("id", connection_array).agg(count("*").alias("copies"))
    )
    location_count = when(try_cast_int(col("id")).isNotNull(), col("copies")).otherwise(
        0
    )
    return connections.groupBy(try_cast_int(col("connection_id")).alias("evse_id")).agg(
        _sum_or_null_on_overflow("copies").alias("listed"),
        _sum_or_null_on_overflow(_product("copies", "connectors")).alias("units"),
        _sum_or_null_on_overflow(
            _product("copies", greatest(location_count, lit(1)))
        ).alias("evses"),
        _sum_or_null_on_overflow(
            _product("copies", location_count, location_count)
        ).alias("located_evses"),
    )


def _product(*counts: Column | str) -> Column:
    return functools.reduce(try_multiply, counts)


def _sum_or_null_on_overflow(column: Column | str) -> Column:
    """Sum a column, returning zero for empty input and null if the sum or any of its terms overflowed."""
    return when(count("*") == 0, 0).when(count(column) == count("*"), try_sum(column))


@job
def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the site ids, UUIDs and connection ids that violate the uniqueness assumed by the silver joins."""
    return find_duplicate_keys(SNAPSHOT.read(spark, data_dir))


@job
def connector_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the connectors whose id is missing, overflows 32 bits or collides with another connector's id."""
    return audit_connector_ids(SNAPSHOT.read(spark, data_dir))


@job
def sites_missing_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites dropped from the joined gold reports, with the reason for each."""
    return find_unreported_sites(SNAPSHOT.read(spark, data_dir))


@job
def step_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows after each step from bronze to gold, to locate row loss and join fan-out."""
    return count_rows_per_step(SNAPSHOT.read(spark, data_dir))
