-- The records without their copies.
-- uses: records=poi_snapshot, flat_records
SELECT DISTINCT * FROM flat_records
