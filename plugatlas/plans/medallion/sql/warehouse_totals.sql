-- The size, control total and distinct ids of every table and view built from `records`.
-- uses: records=poi_snapshot, flat_records, charger_location, charger_evse, charger_connector, charger_master_info
-- uses: charger_count_by_state, charger_power_distribution, charging_stations_over_time, key_metrics
SELECT name, row_count, coalesce(total, 0)::BIGINT AS control_total, distinct_ids
FROM (
    SELECT 'bronze_poi', count(*), count(created), count(DISTINCT id) FROM flat_records
    UNION ALL SELECT 'charger_location', count(*), count(timezone), count(DISTINCT location_id) FROM charger_location
    UNION ALL SELECT 'charger_evse', count(*), count(location_id), count(DISTINCT evse_id) FROM charger_evse
    UNION ALL SELECT 'charger_connector', count(*), count(connector_id), count(DISTINCT connector_id)
              FROM charger_connector
    UNION ALL SELECT 'charger_master_info', count(*), count(power_kw), NULL FROM charger_master_info
    UNION ALL SELECT 'charger_count_by_state', count(*), sum(charger_count), NULL FROM charger_count_by_state
    UNION ALL SELECT 'charger_power_distribution', count(*), sum(charger_count), NULL FROM charger_power_distribution
    UNION ALL SELECT 'charging_stations_over_time', count(*), sum(stations_commissioned), NULL
              FROM charging_stations_over_time
    UNION ALL SELECT 'key_metrics', count(*), sum(total_charging_stations), NULL FROM key_metrics
) AS totals (name, row_count, total, distinct_ids)
