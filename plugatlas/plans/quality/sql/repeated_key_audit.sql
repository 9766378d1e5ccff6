SELECT key_kind, key_value, count(*) AS occurrences, count(DISTINCT id) AS distinct_sites, min(id) AS first_site_id
FROM (
    SELECT id, 'site_id' AS key_kind, id::VARCHAR AS key_value FROM poi_snapshot
    UNION ALL
    SELECT id, 'uuid', translate(uuid, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM poi_snapshot
    UNION ALL
    SELECT id, 'connection_id', unnest(connections).id::VARCHAR FROM poi_snapshot
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
