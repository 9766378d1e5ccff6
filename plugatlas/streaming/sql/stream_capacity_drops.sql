-- uses: opening=sites, records=poi_updates, edits=sites
SELECT update_id, site_id, modified_at, is_deleted,
       coalesce(lag(if(is_deleted, 0, edits.site_connectors)) OVER in_order,
                opening.site_connectors, 0) AS connectors_before,
       if(is_deleted, 0, edits.site_connectors) AS connectors_after
FROM edits LEFT JOIN opening USING (site_id)
WINDOW in_order AS (PARTITION BY site_id ORDER BY modified_at, update_id)
QUALIFY connectors_after < connectors_before
