-- uses: documents=checked_files, records=decoded_records, flat_records
SELECT file_path AS storage_path, record_no, folder, id AS id, uuid AS uuid, created AS created_timestamp,
       len(connections)::INT AS connection_count
FROM flat_records
