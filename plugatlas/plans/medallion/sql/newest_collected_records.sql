-- uses: api_to_landing, documents=checked_responses, decoded_records
SELECT * EXCLUDE (country_code) FROM decoded_records
WHERE run_at = (SELECT max(run_at) FROM api_to_landing WHERE landed)
