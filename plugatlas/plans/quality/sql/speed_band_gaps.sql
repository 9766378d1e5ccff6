-- uses: rated=plugs, speed_bands
SELECT power_kw, power_type, count(*) AS connectors, count(DISTINCT site_id) AS sites
FROM speed_bands
WHERE charging_speed IS NULL
GROUP BY ALL
