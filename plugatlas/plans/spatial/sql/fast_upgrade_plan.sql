-- Every pick recounts the gain of every cell.
-- uses: sites, plugs
WITH RECURSIVE placed AS (
    SELECT site_id, floor(16 * latitude)::INT AS y, floor(16 * longitude)::INT AS x FROM sites WHERE located
), serves AS (
    SELECT site_id, (y + dy)::INT AS y, (x + dx)::INT AS x FROM placed, range(-1, 2) ys(dy), range(-1, 2) xs(dx)
), needs AS MATERIALIZED (
    FROM serves SEMI JOIN placed USING (y, x)
    WHERE site_id NOT IN (
        SELECT serves.site_id FROM serves JOIN placed USING (y, x)
        WHERE placed.site_id IN (SELECT site_id FROM plugs WHERE power_kw >= 50)
    )
), picks AS (
    SELECT 0 AS pick_no, 0 AS cell_y, 0 AS cell_x, 0::BIGINT AS newly_served, []::BIGINT[] AS served
    UNION ALL
    (
        SELECT pick_no + 1, y, x, len(gained), served || gained
        FROM picks, (
            SELECT y, x, list(site_id) AS gained FROM needs
            WHERE site_id NOT IN (SELECT unnest(served) FROM picks)
            GROUP BY y, x
        )
        WHERE pick_no < 10
        ORDER BY len(gained) DESC, y, x
        LIMIT 1
    )
)
SELECT pick_no, cell_y, cell_x, newly_served,
       (SELECT count(DISTINCT site_id) FROM needs) - len(served) AS still_unserved
FROM picks
WHERE pick_no > 0
