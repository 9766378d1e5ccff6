-- uses: records=winning_edits, sites
SELECT site_id, updates, update_id, modified_at, is_deleted, if(is_deleted, NULL, operatorid) AS operatorid,
       if(is_deleted, NULL, state) AS state, if(is_deleted, 0, site_connectors) AS connectors
FROM sites JOIN (SELECT id, count(DISTINCT update_id) AS updates FROM poi_updates GROUP BY id) USING (id)
