-- uses: documents=checked_responses, decoded_records
SELECT request_id, record_no, run_at, id AS id, uuid AS uuid, addressinfo.town AS town,
       len(connections)::INT AS connection_count, count(*) OVER (PARTITION BY request_id) >= max_results AS at_cap
FROM decoded_records
WHERE country_code = 'US'
