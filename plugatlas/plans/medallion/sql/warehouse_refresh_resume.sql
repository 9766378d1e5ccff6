-- uses: warehouse_totals
SELECT name AS table_name, if(name IN ('bronze_poi', 'charger_location'), 1, 2) AS built_in_attempt, row_count,
       distinct_ids
FROM warehouse_totals
WHERE distinct_ids IS NOT NULL
