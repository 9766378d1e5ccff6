-- uses: points=repair_candidates, point_zones
SELECT site_id, if(timezone IS NULL, 'unresolved', repair) AS repair,
       point_zones.latitude, point_zones.longitude, timezone
FROM points LEFT JOIN point_zones USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY timezone IS NULL, attempt) = 1
    AND (attempt > 0 OR timezone IS NULL)
