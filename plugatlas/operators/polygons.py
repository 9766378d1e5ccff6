"""Time zone lookup using a ray-casting point-in-polygon join.

A point is inside a polygon if and only if a ray cast east from it crosses the rings an odd number of times.
The ray can only cross edges at its own latitude, so edges are bucketed into narrow latitude bands, one row per
band. A lookup is then an equi-join with no fan-out, followed by a test against a few edges.
An index too large to broadcast is also bucketed by degree of longitude to increase join key cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    struct,
    when,
)

from plugatlas.functions.sphere import has_coordinates_in_range
from plugatlas.sizing import is_broadcastable
from plugatlas.storage.scratch import materialize_with_count


class ZoneIndex:
    """A spatial index of time zone polygons. Polygons must be split at the antimeridian.

    Increase ``bands_per_degree`` for more detailed boundaries; it does not affect the results.
    """

    def __init__(self, zones: DataFrame, bands_per_degree: int = 8):
        self._bands_per_degree = bands_per_degree
        bands, band_count = materialize_with_count(self._bands(_extract_edges(zones)))
        self._is_broadcast = is_broadcastable(bands, band_count)
        self._index = (
            broadcast(bands)
            if self._is_broadcast
            else _bucket_by_longitude(bands).hint("merge")
        )

    def locate(
        self,
        points: DataFrame,
        latitude: Column,
        longitude: Column,
        output_col: str = "timezone",
    ) -> DataFrame:
        """Add each point's time zone, or null if none matches. Where polygons overlap, use the name that sorts first."""
        is_in_range = has_coordinates_in_range(latitude, longitude)
        join_keys = {"_band": when(is_in_range, self._band(latitude))}
        if not self._is_broadcast:
            # Points with missing or out-of-range coordinates never match. Salt their join key to avoid skew.
            join_keys["_degree"] = when(is_in_range, _degree(longitude)).otherwise(
                spark_partition_id()
            )
        containing_polygons = F.filter(
            "_polygons", lambda polygon: _contains(polygon, longitude, latitude)
        )
        joined = points.withColumns(join_keys).join(
            self._index, list(join_keys), "left"
        )
        return joined.withColumn(
            output_col, array_min(containing_polygons["tzid"])
        ).drop(*join_keys, "_polygons")

    def _band(self, latitude: Column) -> Column:
        return floor(
            greatest(least(latitude, lit(90)), lit(-90)) * self._bands_per_degree
        )

    def _bands(self, edges: DataFrame) -> DataFrame:
        spanned_bands = sequence(
            self._band(col("south.lat")), self._band(col("north.lat"))
        )
        return (
            edges.withColumn("_band", explode(spanned_bands))
            .repartition("_band")
            .groupBy("_band", "polygon", "tzid")
            .agg(
                F.min(least("south.lon", "north.lon")).alias("west"),
                F.max(greatest("south.lon", "north.lon")).alias("east"),
                collect_list(struct("south", "north")).alias("edges"),
            )
            .groupBy("_band")
            .agg(
                collect_list(struct("tzid", "west", "east", "edges")).alias("_polygons")
            )
        )


def _degree(longitude: Column) -> Column:
    return floor(greatest(least(longitude, lit(180)), lit(-180)))


def _bucket_by_longitude(bands: DataFrame) -> DataFrame:
    """Split each band into one row per degree of longitude, keeping only the polygons that overlap that degree."""
    polygons = col("_polygons")
    degree = col("_degree")
    spanned_degrees = sequence(
        _degree(array_min(polygons["west"])), _degree(array_max(polygons["east"]))
    )
    overlapping = F.filter(
        polygons,
        lambda polygon: degree.between(
            _degree(polygon["west"]), _degree(polygon["east"])
        ),
    )
    return bands.withColumn("_degree", explode(spanned_degrees)).withColumn(
        "_polygons", overlapping
    )


def _extract_edges(zones: DataFrame) -> DataFrame:
    """Return the non-horizontal polygon edges, oriented from south to north.

    This makes the arithmetic on a shared edge identical for both zones, so no point falls between them.
    """
    polygons = zones.withColumn("polygon", monotonically_increasing_id())
    rings = polygons.select("polygon", "tzid", explode("rings").alias("start"))
    rings = rings.withColumn(
        "end", concat(F.slice("start", 2, size("start")), F.slice("start", 1, 1))
    )
    start, end = col("start"), col("end")
    is_northward = start["lat"] < end["lat"]
    return (
        rings.select("polygon", "tzid", inline(arrays_zip("start", "end")))
        .filter(start["lat"] != end["lat"])
        .select(
            "polygon",
            "tzid",
            when(is_northward, start).otherwise(end).alias("south"),
            when(is_northward, end).otherwise(start).alias("north"),
        )
    )


def _contains(polygon: Column, x: Column, y: Column) -> Column:
    """Test containment by ray casting. A point on an edge belongs to its east side, or north if it is horizontal."""

    def is_crossed(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        dx = north["lon"] - south["lon"]
        dy = north["lat"] - south["lat"]
        spans_latitude = (south["lat"] <= y) & (y < north["lat"])
        return spans_latitude & ((x - south["lon"]) * dy < (y - south["lat"]) * dx)

    crossings = size(F.filter(polygon["edges"], is_crossed))
    return (polygon["west"] <= x) & (x < polygon["east"]) & (crossings % 2 == 1)
