WITH edits AS (
    SELECT *, modified_at > lag(modified_at) OVER (PARTITION BY id ORDER BY modified_at, update_id) + INTERVAL 30 MINUTE
                  AS is_break
    FROM (SELECT DISTINCT id, update_id, modified_at FROM poi_updates)
)
SELECT id AS site_id, min(modified_at) AS session_start, max(modified_at) AS session_end, count(*) AS updates,
       last(update_id ORDER BY modified_at, update_id) AS last_update_id
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY id ORDER BY modified_at, update_id) AS session FROM edits)
GROUP BY id, session
