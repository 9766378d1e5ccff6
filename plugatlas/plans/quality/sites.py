"""Validation rules for site records and field completeness profiling per operator."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    find_in_set,
    inline,
    lit,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from plugatlas.functions.equipment import try_cast_int, rated_kw, site_evse_count
from plugatlas.functions.sphere import has_valid_coordinates
from plugatlas.functions.times import parse_registry_timestamp
from plugatlas.jobs import job
from plugatlas.operators.records import distinct_sites
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED_SITES = "site_accepted"
SITE_QUARANTINE = "site_quarantine"
MAX_QUANTITY = 100

# Fields included in the completeness profile.
SITE_PROFILE_FIELDS = (
    "uuid",
    "dateplanned",
    "addressinfo.addressline1",
    "addressinfo.town",
    "addressinfo.stateorprovince",
    "addressinfo.postcode",
    "addressinfo.latitude",
)
CONNECTION_PROFILE_FIELDS = ("quantity", "currenttypeid", "voltage", "amps", "powerkw")


def site_quarantine_conditions(max_quantity: int = MAX_QUANTITY) -> dict[str, Column]:
    """Return conditions, keyed by reason code, that flag values the silver jobs would silently drop or inflate."""
    date_planned = col("dateplanned")
    return {
        "connection_id": exists(
            "connections.id", lambda value: try_cast_int(value).isNull()
        ),
        "coordinates": ~has_valid_coordinates(
            col("addressinfo.latitude"), col("addressinfo.longitude")
        ),
        "created": parse_registry_timestamp(col("datecreated")).isNull(),
        "planned": date_planned.isNotNull()
        & parse_registry_timestamp(date_planned).isNull(),
        "power": exists(
            "connections.powerkw",
            lambda kw: (kw < 0) | (kw.isNotNull() & rated_kw(kw).isNull()),
        ),
        "quantity": exists(
            "connections.quantity", lambda quantity: ~quantity.between(0, max_quantity)
        ),
        "site_id": try_cast_int(col("id")).isNull(),
    }


def quarantine_sites(
    records: DataFrame, warehouse: Warehouse, max_quantity: int = MAX_QUANTITY
) -> dict[str, int]:
    """Write each full site record to the accepted table, or to the quarantine table with its reason codes.

    Returns the number of quarantined sites per reason code.
    """
    conditions = site_quarantine_conditions(max_quantity)
    reasons = concat_ws(
        ",", *(when(condition, code) for code, condition in conditions.items())
    )
    observation = Observation()
    reason_counts = (
        count_if(find_in_set(lit(code), "reasons") > 0).alias(code)
        for code in conditions
    )
    quarantined = (
        records.filter(reasons != "").distinct().withColumn("reasons", reasons)
    )
    warehouse.replace(SITE_QUARANTINE, quarantined.observe(observation, *reason_counts))
    warehouse.replace(ACCEPTED_SITES, records.filter(reasons == "").distinct())
    log.info("Quarantined sites per reason: %s", observation.get)
    return observation.get


def profile_completeness(records: DataFrame) -> DataFrame:
    """Count examined and populated values per operator and field. Blank strings count as missing."""
    field_specs = {}
    for path in SITE_PROFILE_FIELDS:
        is_populated = coalesce(trim(col(path).cast("string")) != "", lit(False))
        field_specs[path.rpartition(".")[2]] = ("sites", is_populated.cast("int"))
    for name in CONNECTION_PROFILE_FIELDS:
        field_specs[name] = (
            "evses",
            zeroifnull(array_size(array_compact(f"connections.{name}"))),
        )
    populated_counts = {name: count for name, (_, count) in field_specs.items()}
    sites = distinct_sites(
        records, "operatorid", evses=zeroifnull(site_evse_count()), **populated_counts
    )
    totals = sites.groupBy("operatorid").agg(
        F.count("*").alias("sites"),
        *(F.sum(name).alias(name) for name in ("evses", *field_specs)),
    )
    field_structs = (
        struct(
            lit(name).alias("field_name"),
            col(total_col).alias("examined"),
            col(name).alias("filled"),
        )
        for name, (total_col, _) in field_specs.items()
    )
    unpivoted = totals.select("operatorid", inline(array(*field_structs)))
    return unpivoted.withColumn("filled_share", try_divide("filled", "examined"))


@job
def site_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sites into accepted and quarantine tables and return each site's validation result."""
    warehouse = Warehouse.scratch(spark)
    quarantine_sites(SNAPSHOT.read(spark, data_dir), warehouse)
    accepted = warehouse.read(ACCEPTED_SITES).withColumn("reasons", lit(""))
    return accepted.unionByName(warehouse.read(SITE_QUARANTINE)).select(
        col("id").alias("site_id"), (col("reasons") == "").alias("accepted"), "reasons"
    )


@job
def field_completeness_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile per-operator completeness of the fields required by the silver tables."""
    return profile_completeness(SNAPSHOT.read(spark, data_dir))
