-- uses: records=edited_snapshot, rated=plugs, speed_bands
SELECT charging_speed, count(*) AS connectors, count(DISTINCT site_id) AS sites FROM speed_bands GROUP BY ALL
