-- uses: records=poi_snapshot, flat_records
SELECT row_number() OVER (ORDER BY id) AS row_no, id, uuid, created AS created_timestamp, town,
       len(connections)::INT AS connection_count
FROM flat_records
