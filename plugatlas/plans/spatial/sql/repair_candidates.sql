-- Each site's point as given, and as each repair would make it.
-- uses: sites
SELECT site_id, unnest([0, 1, 2]) AS attempt, unnest(['none', 'negated', 'swapped']) AS repair,
       unnest([latitude, latitude, longitude]) AS latitude, unnest([longitude, -longitude, latitude]) AS longitude
FROM sites
WHERE sites.latitude IS NOT NULL AND sites.longitude IS NOT NULL
