-- uses: presence
SELECT new.snapshot_at, site_id,
       CASE WHEN NOT old.present THEN 'added' WHEN NOT new.present THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(old.addressinfo IS DISTINCT FROM new.addressinfo, 'addressinfo', NULL),
           if(old.connections IS DISTINCT FROM new.connections, 'connections', NULL),
           if(old.datecreated IS DISTINCT FROM new.datecreated, 'datecreated', NULL),
           if(old.dateplanned IS DISTINCT FROM new.dateplanned, 'dateplanned', NULL),
           if(old.generalcomments IS DISTINCT FROM new.generalcomments, 'generalcomments', NULL),
           if(old.operatorid IS DISTINCT FROM new.operatorid, 'operatorid', NULL),
           if(old.operatorinfo IS DISTINCT FROM new.operatorinfo, 'operatorinfo', NULL),
           if(old.uuid IS DISTINCT FROM new.uuid, 'uuid', NULL)) END AS changed_fields
FROM presence old JOIN presence new USING (site_id)
WHERE old.next_at = new.snapshot_at AND (old.present OR new.present) AND changed_fields IS DISTINCT FROM ''
