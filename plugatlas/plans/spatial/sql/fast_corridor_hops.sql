-- uses: plugs
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, radians((cell_y + 0.5) / 2) AS north, radians((cell_x + 0.5) / 2) AS east,
           row_number() OVER (ORDER BY fast_sites DESC, cell_y, cell_x) AS place
    FROM (
        SELECT floor(2 * latitude)::INT AS cell_y, floor(2 * longitude)::INT AS cell_x,
               count(DISTINCT site_id) AS fast_sites
        FROM plugs
        WHERE located AND power_kw >= 50
        GROUP BY ALL
    )
), links AS MATERIALIZED (
    SELECT a.place, b.place AS other
    FROM cells a JOIN cells b
      ON pow(sin((b.north - a.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)
         <= pow(sin(400 / 6371 / 2), 2)
), reached (place, hops) USING KEY (place) AS (
    SELECT place, 0 FROM cells WHERE place <= 5
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM reached JOIN links USING (place)
    WHERE other NOT IN (SELECT place FROM recurring.reached)
)
SELECT cell_y, cell_x, fast_sites, hops FROM cells LEFT JOIN reached USING (place)
