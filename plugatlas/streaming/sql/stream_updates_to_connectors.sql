-- uses: records=poi_updates, points=plugs, point_zones
SELECT update_id, connection_no, unit_no, site_id, modified_at, connection_id, timezone, power_type, phase, power_kw
FROM points LEFT JOIN point_zones USING (latitude, longitude)
WHERE NOT is_deleted
