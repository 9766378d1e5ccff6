-- uses: presence
SELECT site_id, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen, count(*)::INT AS snapshots_seen,
       (count(*) FILTER (NOT was_present) - 1)::INT AS comebacks,
       if(bool_or(next_at IS NULL), 'active', 'removed') AS status,
       if(status = 'removed', timezone('UTC', max(next_at))::DATE, NULL) AS decommissioned
FROM (SELECT *, lag(present, 1, false) OVER (PARTITION BY site_id ORDER BY snapshot_at) AS was_present FROM presence)
WHERE present
GROUP BY site_id
