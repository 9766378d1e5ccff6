"""Detect physical sites listed under multiple ids, by proximity or address similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
)

from plugatlas.functions.addresses import normalize_postcode, normalize_street, trigrams
from plugatlas.functions.sphere import has_valid_coordinates
from plugatlas.jobs import job
from plugatlas.operators.components import connected_components
from plugatlas.operators.proximity import (
    group_points_into_patches,
    label_sites,
    join_within_radius,
)
from plugatlas.operators.records import COORDINATE_COLUMNS, distinct_sites
from plugatlas.operators.set_similarity import find_similar_sets
from plugatlas.operators.skew import skew_join
from plugatlas.sizing import repartition_by_key
from plugatlas.sources.datasets import SNAPSHOT
from plugatlas.storage.scratch import materialize

# Sites sharing an address are salted into buckets of about this size to spread their pairs across tasks.
SITES_PER_SLICE = 500


def group_by_position(records: DataFrame, radius_km: float = 0.05) -> DataFrame:
    """Group sites into connected components, where edges link sites of the same operator within the radius."""
    sites = distinct_sites(records, "operatorid", *COORDINATE_COLUMNS)
    join_keys = ["operatorid"]
    is_matchable = col("operatorid").isNotNull() & has_valid_coordinates(
        col("latitude"), col("longitude")
    )
    points = group_points_into_patches(
        sites.filter(is_matchable), radius_km, join_keys
    ).withColumnRenamed("patch_id", "node")
    nodes = points.select(*COORDINATE_COLUMNS, *join_keys, "node")
    edges = join_within_radius(
        nodes,
        nodes.withColumnRenamed("node", "other"),
        radius_km,
        by=["other"],
        same=join_keys,
    )
    initial_labels = points.filter(col("point_id") == col("node")).select(
        "node", col("node").alias("label")
    )

    labelled = label_sites(
        sites.filter(is_matchable),
        points,
        connected_components(initial_labels, edges),
        join_keys,
    )
    singletons = sites.filter(~is_matchable).withColumns(
        {"label": col("site_id"), "label_sites": lit(1)}
    )
    return labelled.unionByName(singletons, allowMissingColumns=True).select(
        "site_id",
        col("label").alias("group_id"),
        col("label_sites").alias("group_size"),
        (col("site_id") == col("label")).alias("is_primary"),
    )


def pair_by_address(
    records: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return site pairs in the same postcode whose street addresses meet the trigram similarity threshold.

    Addresses are deduplicated before comparison. The search is exact, so no matching pair is missed.
    """
    sites = distinct_sites(
        records,
        block=normalize_postcode(col("addressinfo.postcode")),
        street=normalize_street(col("addressinfo.addressline1")),
    )
    sites = materialize(sites).filter((col("block") != "") & (length("street") >= 3))
    addresses = materialize(
        sites.groupBy("block", "street").agg(
            F.min("site_id").alias("set_id"), count("*").alias("sites")
        )
    )
    fuzzy_matches = find_similar_sets(
        addresses.withColumn("tokens", trigrams(col("street"))), threshold
    )
    exact_matches = addresses.filter(col("sites") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    pairs = _expand_to_sites(fuzzy_matches.union(exact_matches), sites, addresses)
    site_a, site_b = col("site_a"), col("site_b")
    return pairs.filter((col("set_a") != col("set_b")) | (site_a < site_b)).select(
        least(site_a, site_b).alias("site_id_a"),
        greatest(site_a, site_b).alias("site_id_b"),
        "similarity",
    )


def _expand_to_sites(
    pairs: DataFrame, sites: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Expand address pairs to one row per combination of ``site_a`` and ``site_b``."""
    # Addresses can be long. Hashing them keeps rows narrow enough to size this join by row count.
    address_hash = unhex(sha2(concat_ws("-", "block", "street"), 256)).alias("address")
    bucket_counts = addresses.select(
        address_hash,
        "set_id",
        "sites",
        ceil(col("sites") / SITES_PER_SLICE).alias("slices"),
    )
    address_sites = skew_join(
        sites.select(address_hash, "site_id"), bucket_counts, ["address"], "sites"
    )
    address_sites = address_sites.select(
        "set_id", pmod(F.hash("site_id"), "slices"), "site_id"
    )
    salt_buckets = bucket_counts.select(
        "set_id", explode(sequence(lit(0), col("slices") - 1))
    )
    for side in "ab":
        pairs = pairs.join(
            salt_buckets.toDF(f"set_{side}", f"slice_{side}"), f"set_{side}"
        )
    pairs = repartition_by_key(pairs, "set_a", "slice_a", "set_b", "slice_b")
    for side in "ab":
        join_keys = [f"set_{side}", f"slice_{side}"]
        pairs = pairs.join(address_sites.toDF(*join_keys, f"site_{side}"), join_keys)
    return pairs


@job
def duplicate_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group an operator's listings within 50 metres of each other so that each station is counted once."""
    return group_by_position(SNAPSHOT.read(spark, data_dir))


@job
def similar_address_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate listings by street address similarity, even if coordinates are missing or wrong."""
    return pair_by_address(SNAPSHOT.read(spark, data_dir))
