-- uses: sites, site_distances
WITH RECURSIVE near AS MATERIALIZED (
    SELECT site_id, other_id FROM site_distances WHERE apart < 0.01 AND km <= 0.25
), core AS MATERIALIZED (
    SELECT site_id FROM near GROUP BY site_id HAVING count(*) >= 3
), reached AS (
    SELECT site_id, site_id AS origin FROM core
    UNION
    SELECT other_id, origin FROM reached JOIN core USING (site_id) JOIN near USING (site_id)
)
SELECT site_id,
       CASE WHEN site_id IN (FROM core) THEN 'core' WHEN hub_id IS NULL THEN 'outside' ELSE 'border' END AS role,
       hub_id, nullif(count(hub_id) OVER (PARTITION BY hub_id), 0) AS hub_sites
FROM sites LEFT JOIN (SELECT site_id, min(origin) AS hub_id FROM reached GROUP BY site_id) USING (site_id)
WHERE located
