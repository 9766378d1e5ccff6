-- The distance between every two located sites. `apart` is their difference in latitude, for a cheap filter.
-- uses: sites
SELECT a.site_id, b.site_id AS other_id, abs(a.latitude - b.latitude) AS apart,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
FROM sites a JOIN sites b ON a.site_id <> b.site_id
WHERE a.located AND b.located
