-- uses: sites, plugs
SELECT site_id, coalesce(len(connections), 0)::INT AS evses, count(unit_no) AS connectors,
       count(*) FILTER (power_kw >= 50) AS fast_connectors, sum(power_kw)::DECIMAL(28, 2) AS total_kw,
       max(power_kw) AS max_kw,
       coalesce(string_agg(DISTINCT connector_type, '|' ORDER BY connector_type), '') AS connector_types
FROM sites LEFT JOIN plugs USING (site_id)
GROUP BY site_id, evses
