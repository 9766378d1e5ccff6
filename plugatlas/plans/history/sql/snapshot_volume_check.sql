-- uses: records=poi_history, listed=sites, calendar
SELECT calendar.snapshot_at, state, count(*) FILTER (listed.snapshot_at <> previous_at) AS sites,
       count(*) FILTER (listed.snapshot_at = previous_at) AS previous_sites,
       (sites - previous_sites) / nullif(previous_sites, 0) AS change_ratio,
       previous_sites >= 5 AND 5 * sites < 4 * previous_sites AS alert
FROM calendar JOIN listed ON listed.snapshot_at BETWEEN previous_at AND calendar.snapshot_at
GROUP BY calendar.snapshot_at, state
