-- uses: records=newest_landed_records, flat_records
SELECT id AS id, uuid AS uuid, created AS created_timestamp, dateplanned AS dateplanned, town, "operator",
       len(connections)::INT AS connection_count, file_path AS storage_path, 'REGISTRY_API' AS source_name,
       TIMESTAMP '2024-01-01' AS ingest_timestamp
FROM flat_records
