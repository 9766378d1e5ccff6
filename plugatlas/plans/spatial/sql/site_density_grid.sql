-- uses: listed=sites
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
       floor(longitude * cells_per_degree)::INT AS cell_x, count(*) AS sites,
       sum(site_connectors)::BIGINT AS connectors, count(DISTINCT operatorid) AS operators
FROM (SELECT *, unnest([1, 4, 16, 64]) AS cells_per_degree FROM listed WHERE located)
GROUP BY ALL
