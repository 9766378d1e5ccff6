-- uses: records=edited_snapshot, sites
SELECT site_id, uuid, address, town AS city, state, latitude, longitude, "operator", update_id AS last_update_id,
       CASE WHEN update_id IS NULL THEN 'snapshot' WHEN id IN (SELECT id FROM poi_snapshot) THEN 'updated'
            ELSE 'inserted' END AS origin
FROM sites
