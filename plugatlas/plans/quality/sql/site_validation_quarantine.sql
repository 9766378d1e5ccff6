-- uses: sites, equipment
WITH faults AS (
    SELECT site_id, 'site_id' AS code FROM sites WHERE try_cast(id AS INT) IS NULL
    UNION SELECT site_id, 'coordinates' FROM sites WHERE NOT located
    UNION SELECT site_id, 'created' FROM sites WHERE created IS NULL
    UNION SELECT site_id, 'planned' FROM sites WHERE planned IS NULL AND dateplanned IS NOT NULL
    UNION SELECT site_id, 'connection_id' FROM equipment WHERE try_cast(connection_id AS INT) IS NULL
    UNION SELECT site_id, 'power' FROM equipment WHERE item.powerkw < 0 OR item.powerkw > 0 AND power_kw IS NULL
    UNION SELECT site_id, 'quantity' FROM equipment WHERE item.quantity < 0 OR item.quantity > 100
)
SELECT site_id, count(code) = 0 AS accepted, coalesce(string_agg(code, ',' ORDER BY code), '') AS reasons
FROM sites LEFT JOIN faults USING (site_id)
GROUP BY site_id
