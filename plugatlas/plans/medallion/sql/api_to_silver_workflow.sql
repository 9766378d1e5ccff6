-- uses: api_to_landing, records=newest_collected_records, warehouse_totals
SELECT name AS table_name, (SELECT max(run_at) FROM api_to_landing WHERE landed) AS run_at, row_count, distinct_ids
FROM warehouse_totals
WHERE distinct_ids IS NOT NULL AND EXISTS (FROM api_to_landing WHERE landed)
