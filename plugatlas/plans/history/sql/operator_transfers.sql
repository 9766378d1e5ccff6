-- uses: records=poi_history, listed=sites
SELECT from_operatorid, operatorid AS to_operatorid, count(*) AS transfers, count(DISTINCT site_id) AS sites,
       sum(site_connectors)::BIGINT AS connectors, min(snapshot_at) AS first_at, max(snapshot_at) AS last_at
FROM (
    SELECT *, lag(operatorid IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY snapshot_at) AS from_operatorid
    FROM listed
)
WHERE from_operatorid <> operatorid
GROUP BY ALL
