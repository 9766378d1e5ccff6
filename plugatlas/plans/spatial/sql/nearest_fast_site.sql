-- uses: sites, plugs, site_distances
SELECT site_id, best.other_id AS nearest_site_id, best.km AS distance_km
FROM sites
LEFT JOIN (
    SELECT site_id, min({'millimetres': round(km * 1e6), 'other_id': other_id, 'km': km}) AS best
    FROM site_distances
    WHERE other_id IN (SELECT site_id FROM plugs WHERE power_kw >= 50)
    GROUP BY site_id
) USING (site_id)
WHERE located
