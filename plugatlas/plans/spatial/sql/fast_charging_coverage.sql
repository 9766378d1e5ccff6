-- uses: plugs
WITH grid AS (
    SELECT y::INT AS cell_y, x::INT AS cell_x, (y + 0.5) / 4 AS north, (x + 0.5) / 4 AS east
    FROM range(96, 200) ys(y), range(-500, -268) xs(x)
), covered AS (
    SELECT cell_y, cell_x, site_id
    FROM grid JOIN plugs ON latitude BETWEEN north - 0.5 AND north + 0.5
    WHERE located AND power_kw >= 50
      AND pow(sin(radians(north - latitude) / 2), 2)
          + cos(radians(north)) * cos(radians(latitude)) * pow(sin(radians(east - longitude) / 2), 2)
          <= pow(sin(50 / 6371 / 2), 2)
)
SELECT cell_y, cell_x, count(DISTINCT site_id) AS fast_sites, count(site_id) AS fast_connectors,
       fast_sites = 0 AS is_gap
FROM grid LEFT JOIN covered USING (cell_y, cell_x)
GROUP BY cell_y, cell_x
