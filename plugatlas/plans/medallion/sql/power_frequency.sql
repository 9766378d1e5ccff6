-- uses: charger_connector
SELECT power_kw, count(*) AS connector_count FROM charger_connector GROUP BY ALL
