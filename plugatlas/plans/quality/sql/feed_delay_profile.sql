SELECT timezone('UTC', modified_at)::DATE AS edit_date, count(*) AS updates,
       count(*) FILTER (received_at < modified_at) AS early_updates,
       avg((received_at <= modified_at + INTERVAL 1 MINUTE)::INT) AS share_within_minute,
       avg((received_at <= modified_at + INTERVAL 1 HOUR)::INT) AS share_within_hour,
       avg((received_at <= modified_at + INTERVAL 24 HOUR)::INT) AS share_within_day,
       max(epoch_us(received_at) - epoch_us(modified_at)) / 3.6e9 AS max_delay_hours
FROM (SELECT DISTINCT update_id, modified_at, received_at FROM poi_updates)
GROUP BY ALL
