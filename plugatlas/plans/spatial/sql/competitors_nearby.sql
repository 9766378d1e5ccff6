-- uses: sites, site_distances
SELECT own.site_id, count(other.site_id) AS nearby_sites,
       count(*) FILTER (own.operatorid <> other.operatorid) AS rival_sites,
       count(DISTINCT other.operatorid) FILTER (own.operatorid <> other.operatorid) AS rival_operators,
       coalesce(sum(other.site_connectors) FILTER (own.operatorid <> other.operatorid), 0)::BIGINT AS rival_connectors
FROM sites own
LEFT JOIN (FROM site_distances WHERE apart < 0.01 AND km <= 1) near USING (site_id)
LEFT JOIN sites other ON other.site_id = near.other_id
WHERE own.located
GROUP BY own.site_id
