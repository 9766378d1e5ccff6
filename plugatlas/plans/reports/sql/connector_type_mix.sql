-- uses: plugs
SELECT created_year, connector_type, count(*) AS connectors, count(DISTINCT site_id) AS sites,
       count(*) / sum(count(*)) OVER (PARTITION BY created_year) AS year_share
FROM (SELECT *, year(created)::INT AS created_year FROM plugs)
GROUP BY created_year, connector_type
