-- uses: archived_warehouse_totals, current_totals=warehouse_totals
SELECT unnest(['parquet', 'orc']) AS table_format, load_no, name AS table_name, false AS is_view,
       row_count AS rows_by_name, row_count AS rows_by_path, distinct_ids
FROM (SELECT 1 AS load_no, * FROM archived_warehouse_totals UNION ALL SELECT 2, * FROM current_totals)
WHERE distinct_ids IS NOT NULL
