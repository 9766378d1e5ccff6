-- The tables are built here, and their rows counted.
-- uses: records=poi_snapshot, sites=flat_records, equipment, plugs
-- uses: charger_location, charger_evse, charger_connector, charger_master_info
SELECT 1 AS step_no, 'bronze_poi' AS step_name, count(*) AS row_count FROM records
UNION ALL SELECT 2, 'charger_location', count(*) FROM charger_location
UNION ALL SELECT 3, 'sites_with_connections', count(*) FROM records WHERE len(connections) > 0
UNION ALL SELECT 4, 'connections', count(*) FROM equipment
UNION ALL SELECT 5, 'charger_evse', count(*) FROM charger_evse
UNION ALL SELECT 6, 'connector_units', count(*) FROM plugs
UNION ALL SELECT 7, 'charger_connector', count(*) FROM charger_connector
UNION ALL SELECT 8, 'charger_master_info', count(*) FROM charger_master_info
