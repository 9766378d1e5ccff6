-- uses: records=last_archived_records, warehouse_totals
SELECT * FROM warehouse_totals
