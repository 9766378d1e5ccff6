"""Time zone lookup, local time conversion and coordinate repair for sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from plugatlas.functions.times import to_local_ntz, parse_registry_timestamp, to_utc_ntz
from plugatlas.jobs import job
from plugatlas.operators.polygons import ZoneIndex
from plugatlas.operators.records import distinct_sites, site_columns
from plugatlas.sources.datasets import SNAPSHOT, ZONES


def assign_time_zones(records: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Return each site's coordinates and the time zone that contains them."""
    sites = distinct_sites(records, "latitude", "longitude")
    return zone_index.locate(sites, col("latitude"), col("longitude"))


def localize_entry_times(records: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Convert each site's creation timestamp to its local time, accounting for daylight saving time.

    The UTC offset is truncated to whole minutes, dropping any seconds in a local mean time (LMT) offset.
    """
    sites = distinct_sites(
        records,
        "latitude",
        "longitude",
        created=parse_registry_timestamp(col("datecreated")),
    )
    created = col("created")
    created_local = col("clock")
    return (
        zone_index.locate(sites, col("latitude"), col("longitude"))
        .withColumn("clock", to_local_ntz(created, "timezone"))
        .select(
            "site_id",
            "timezone",
            created,
            created_local.cast("string").alias("created_local"),
            (created_local - to_utc_ntz(created))
            .cast("interval minute")
            .cast("int")
            .alias("utc_offset_minutes"),
        )
    )


def repair_coordinates(records: DataFrame, zone_index: ZoneIndex) -> DataFrame:
    """Return sites whose coordinates match no time zone, each with the first repair that yields a match, if any.

    The repairs cover two common data entry errors: a negated longitude, then swapped coordinates.
    Few sites are affected, so deduplication runs after filtering to unmatched sites.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    repairs = {"negated": (latitude, -longitude), "swapped": (longitude, latitude)}
    sites = records.select(*site_columns("site_id", "latitude", "longitude"))
    sites = zone_index.locate(
        sites.filter(latitude.isNotNull() & longitude.isNotNull()), latitude, longitude
    )
    unmatched_sites = sites.filter(col("timezone").isNull()).drop("timezone").distinct()
    candidates = []
    for name, (new_lat, new_lon) in repairs.items():
        unmatched_sites = zone_index.locate(unmatched_sites, new_lat, new_lon, name)
        candidate = struct(
            lit(name).alias("repair"),
            new_lat.alias("latitude"),
            new_lon.alias("longitude"),
            col(name).alias("timezone"),
        )
        candidates.append(when(col(name).isNotNull(), candidate))
    repaired = unmatched_sites.withColumn("outcome", coalesce(*candidates))
    return repaired.select("site_id", "outcome.*").fillna("unresolved", "repair")


@job
def site_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site the time zone whose boundary polygon contains it."""
    return assign_time_zones(
        SNAPSHOT.read(spark, data_dir), ZoneIndex(ZONES.read(spark, data_dir))
    )


@job
def site_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each site's creation timestamp to its local time zone."""
    return localize_entry_times(
        SNAPSHOT.read(spark, data_dir), ZoneIndex(ZONES.read(spark, data_dir))
    )


@job
def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair sites that match no time zone because of a sign error or swapped coordinates."""
    return repair_coordinates(
        SNAPSHOT.read(spark, data_dir), ZoneIndex(ZONES.read(spark, data_dir))
    )
