-- uses: records=poi_snapshot, points=flat_records, point_zones
SELECT try_cast(id AS INT) AS location_id, uuid AS operator_location_id, id::VARCHAR AS source_location_id,
       'PUBLIC' AS location_type, NULL::VARCHAR AS location_sub_type, NULL::VARCHAR AS name, country_code, address,
       town AS city, state AS county, addressinfo.postcode AS postal_code, latitude, longitude, timezone,
       'active' AS status, "operator", "operator" AS owning_company, 'bronze_poi' AS source, created,
       TIMESTAMP '2024-01-01' AS modified, modified AS processed, planned::DATE AS commissioned,
       NULL::DATE AS decommissioned
FROM points LEFT JOIN point_zones USING (latitude, longitude)
