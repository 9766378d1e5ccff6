-- The zone of each covered point of `points`, by testing it against every edge.
WITH polygons AS (
    SELECT *, row_number() OVER () AS polygon FROM zone_polygons
), corners AS (
    SELECT polygon, tzid, ring, generate_subscripts(ring, 1) AS no
    FROM (SELECT polygon, tzid, unnest(rings) AS ring FROM polygons)
), edges AS (
    SELECT polygon, tzid, ring[no] AS a, ring[no % len(ring) + 1] AS b,
           if(a['lat'] < b['lat'], a, b) AS low, if(a['lat'] < b['lat'], b, a) AS high
    FROM corners
), inside AS (
    SELECT latitude, longitude, tzid
    FROM (SELECT DISTINCT latitude, longitude FROM points WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    JOIN edges ON low.lat <= latitude AND latitude < high.lat
    WHERE longitude < low.lon + (latitude - low.lat) / (high.lat - low.lat) * (high.lon - low.lon)
    GROUP BY latitude, longitude, polygon, tzid
    HAVING count(*) % 2 = 1
)
SELECT latitude, longitude, min(tzid) AS timezone FROM inside GROUP BY ALL
