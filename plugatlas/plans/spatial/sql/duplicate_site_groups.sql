-- uses: sites, site_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT near.site_id, other_id
    FROM (FROM site_distances WHERE apart < 0.01 AND km <= 0.05) near
    JOIN sites own USING (site_id)
    JOIN sites other ON other.site_id = other_id AND other.operatorid = own.operatorid
), reached AS (
    SELECT site_id, site_id AS origin FROM sites
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (site_id)
)
SELECT site_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       site_id = group_id AS is_primary
FROM reached
GROUP BY site_id
