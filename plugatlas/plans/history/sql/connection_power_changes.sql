-- uses: records=poi_history, equipment
SELECT site_id, connection_id, snapshot_at, lag(snapshot_at) OVER readings AS previous_at,
       lag(power_kw) OVER readings AS old_kw, power_kw AS new_kw,
       if(new_kw > old_kw, 'upgrade', 'downgrade') AS direction
FROM (
    FROM equipment
    QUALIFY row_number() OVER (PARTITION BY site_id, snapshot_at, connection_id ORDER BY connection_no) = 1
)
WHERE connection_id IS NOT NULL AND power_kw IS NOT NULL
WINDOW readings AS (PARTITION BY site_id, connection_id ORDER BY snapshot_at)
QUALIFY old_kw <> new_kw
