-- uses: archived_warehouse_totals, current_totals=warehouse_totals
SELECT name AS view_name, column_count, old.row_count AS rows_before, new.row_count AS rows_after
FROM (
    VALUES ('charger_master_info', 23), ('charger_count_by_state', 3), ('charger_power_distribution', 2),
           ('charging_stations_over_time', 2), ('key_metrics', 3)
) AS views (name, column_count)
JOIN archived_warehouse_totals old USING (name)
JOIN current_totals new USING (name)
