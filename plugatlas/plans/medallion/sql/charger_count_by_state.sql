-- uses: charger_master_info
SELECT county AS state, power_type, count(connector_id) AS charger_count FROM charger_master_info GROUP BY ALL
