"""Per-site proximity analysis: nearest fast-charging site and nearby competitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    nvl2,
    shiftright,
    when,
    zeroifnull,
)

from plugatlas.functions.equipment import (
    site_connector_count,
    site_fast_connector_count,
)
from plugatlas.jobs import job
from plugatlas.operators.nearest import find_nearest_neighbor
from plugatlas.operators.ordering import with_global_row_number
from plugatlas.operators.proximity import join_within_radius
from plugatlas.operators.records import (
    COORDINATE_COLUMNS,
    distinct_sites_with_coordinates,
)
from plugatlas.operators.skew import skew_join
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize

_SCOPE_COLUMNS = ["is_own", "scope"]


def find_nearest_fast(records: DataFrame) -> DataFrame:
    """For each site with coordinates, find the nearest other site with a fast connector."""
    sites = materialize(
        distinct_sites_with_coordinates(
            records, is_fast=site_fast_connector_count() > 0
        )
    )
    return find_nearest_neighbor(sites, sites.filter("is_fast"))


def count_competitors(records: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """For each site with coordinates, count its neighbours and nearby competitor sites, operators and connectors.

    Totals are computed in two scopes: across all operators and for the site's own operator. Competitor counts
    are the difference. Neither total depends on the individual site, so co-located sites share radius searches.
    """
    has_operator = col("operatorid").isNotNull()
    is_own = col("is_own")
    scoped_sites = (
        _index_operators(
            materialize(
                distinct_sites_with_coordinates(
                    records, "operatorid", own_connectors=site_connector_count()
                )
            )
        )
        .withColumn("is_own", explode(lit([False, True])))
        .filter(has_operator | ~is_own)
        .withColumn("scope", when(is_own, col("operatorid")).otherwise(0))
    )
    sign = when(is_own, -1).when(has_operator, 1).otherwise(0)
    return (
        skew_join(
            scoped_sites,
            _aggregate_within_radius(scoped_sites, radius_km),
            [*COORDINATE_COLUMNS, *_SCOPE_COLUMNS],
            "sites_here",
        )
        .groupBy("site_id")
        .agg(
            (F.max("all_sites") - 1).alias("nearby_sites"),
            *(
                F.sum(sign * col(name)).alias(f"rival_{name}")
                for name in ("sites", "operators", "connectors")
            ),
        )
    )


def _index_operators(sites: DataFrame) -> DataFrame:
    """Replace operator ids with their rank by site count, keeping bitsets compact even when ids are sparse."""
    with_operator = sites.filter(col("operatorid").isNotNull())
    is_unknown = col("operatorid").isNull()
    ranks = with_global_row_number(
        with_operator.groupBy("operatorid").count(),
        [desc("count"), "operatorid"],
        "rank",
    )
    indexed = skew_join(with_operator, ranks, ["operatorid"], "count").withColumn(
        "operatorid", col("rank")
    )
    return indexed.select(*sites.columns).unionByName(sites.filter(is_unknown))


def _aggregate_within_radius(scoped_sites: DataFrame, radius_km: float) -> DataFrame:
    """Aggregate the sites within the radius of each point, per scope.

    ``all_sites`` counts every site, while ``sites``, ``connectors`` and ``operators`` only cover sites with a
    known operator. Operator sets are encoded as bitsets, one 64-bit word per row, so they can be merged with
    bitwise OR while the counts are summed.
    """
    group_cols = [*COORDINATE_COLUMNS, *_SCOPE_COLUMNS]
    targets = materialize(
        scoped_sites.groupBy(
            *group_cols, shiftright("operatorid", 6).alias("word")
        ).agg(
            count("*").alias("all_sites"),
            count("operatorid").alias("sites"),
            F.sum(nvl2("operatorid", "own_connectors", lit(0))).alias("connectors"),
            bit_or(expr("shiftleft(1L, int(operatorid & 63))")).alias("bits"),
        )
    )
    count_cols = ("all_sites", "sites", "connectors")
    agg_funcs = dict.fromkeys(count_cols, F.sum) | {"bits": bit_or}
    sums = [F.sum(name).alias(name) for name in count_cols]
    probes = targets.groupBy(*group_cols).agg(F.sum("all_sites").alias("sites_here"))
    return (
        join_within_radius(
            probes, targets, radius_km, agg_funcs, by=["word"], same=_SCOPE_COLUMNS
        )
        .groupBy(*probes.columns, "word")
        .agg(*sums, bit_count(bit_or("bits")).alias("operators"))
        .groupBy(*probes.columns)
        .agg(*sums, zeroifnull(F.sum("operators")).alias("operators"))
    )


@job
def nearest_fast_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other fast-charging site for each site, with no distance limit."""
    return find_nearest_fast(SNAPSHOT.read(spark, data_dir))


@job
def competitors_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other sites, competing operators and competitor connectors within 1 km of each site."""
    return count_competitors(SNAPSHOT.read(spark, data_dir))
