-- Every archived site in every snapshot, whether it is `present` in it or not.
-- uses: records=poi_history, sites, calendar
SELECT *, id IS NOT NULL AS present
FROM (FROM (SELECT DISTINCT site_id FROM sites), calendar) LEFT JOIN sites USING (site_id, snapshot_at)
