-- The difference between the equipment before and after all edits.
-- uses: old=identified_equipment, records=edited_snapshot, new=identified_equipment
SELECT site_id, connection_id,
       CASE WHEN old.site_id IS NULL THEN 'insert' WHEN new.site_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       old.quantity AS old_quantity, new.quantity AS new_quantity,
       old.powerkw AS old_powerkw, new.powerkw AS new_powerkw
FROM old FULL JOIN new USING (site_id, connection_id)
WHERE old.compared IS DISTINCT FROM new.compared
