-- uses: sites, site_timezone
SELECT site_id, timezone, created, strftime(clock, '%Y-%m-%d %H:%M:%S') AS created_local,
       trunc(date_diff('second', created, clock) / 60)::INT AS utc_offset_minutes
FROM (
    SELECT site_id, timezone, created, timezone(known.name, timezone('UTC', created)) AS clock
    FROM sites JOIN site_timezone USING (site_id) LEFT JOIN pg_timezone_names() known ON known.name = timezone
)
