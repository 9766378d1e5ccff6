-- The sites that are in fact absent from the wide gold view.
-- uses: charger_master_info, sites
SELECT site_id,
       CASE WHEN try_cast(id AS INT) IS NULL THEN 'site_id_overflow'
            WHEN coalesce(len(connections), 0) = 0 THEN 'no_connections'
            WHEN list_count([try_cast(c.id AS INT) FOR c IN connections]) = 0 THEN 'no_usable_connection_id'
            ELSE 'no_connectors' END AS reason,
       state, "operator"
FROM sites ANTI JOIN (SELECT location_id FROM charger_master_info) ON site_id = location_id
