-- uses: points=sites, point_zones
SELECT site_id, latitude, longitude, timezone FROM points LEFT JOIN point_zones USING (latitude, longitude)
