SELECT date_trunc('hour', timezone('UTC', modified_at)) AS hour_start, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (is_deleted) AS deletions, count(DISTINCT id) AS sites,
       count(DISTINCT update_id) FILTER (received_at > modified_at + INTERVAL 1 HOUR) AS late_updates
FROM poi_updates
GROUP BY ALL
