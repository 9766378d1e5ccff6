-- uses: official_states, plugs
SELECT state_code, power_type, state_name, count(*) AS connectors, count(DISTINCT site_id) AS sites
FROM plugs LEFT JOIN official_states USING (site_id)
GROUP BY ALL
