-- uses: rated=charger_connector, speed_bands
SELECT charging_speed, count(connector_id) AS charger_count FROM speed_bands GROUP BY ALL
