-- uses: records=newest_landed_records, warehouse_totals
SELECT name AS object_name, row_count, control_total FROM warehouse_totals
