-- The archived snapshots in order.
SELECT snapshot_at, lag(snapshot_at) OVER in_order AS previous_at, lead(snapshot_at) OVER in_order AS next_at
FROM (SELECT DISTINCT snapshot_at FROM poi_history)
WINDOW in_order AS (ORDER BY snapshot_at)
