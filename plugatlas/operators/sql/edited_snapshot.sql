-- The current snapshot after all edits.
-- uses: winning_edits
SELECT * FROM winning_edits WHERE NOT is_deleted
UNION ALL BY NAME
SELECT * FROM poi_snapshot ANTI JOIN winning_edits USING (id)
