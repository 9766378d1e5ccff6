-- The whole registry as it stood at the end of each day of edits.
SELECT as_of_date, record.*
FROM (SELECT DISTINCT timezone('UTC', received_at)::DATE AS as_of_date FROM poi_updates)
JOIN (FROM poi_updates UNION ALL BY NAME FROM poi_snapshot) record
  ON coalesce(timezone('UTC', received_at)::DATE <= as_of_date, true)
QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY modified_at DESC NULLS LAST, update_id DESC) = 1
    AND is_deleted IS NOT TRUE
