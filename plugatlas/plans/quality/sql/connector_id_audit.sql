-- uses: plugs
SELECT site_id, connection_no, unit_no, id_text,
       CASE WHEN id_text IS NULL THEN 'missing' WHEN try_cast(id_text AS INT) IS NULL THEN 'overflow'
            WHEN sharing > 1 THEN 'collision' END AS problem,
       sharing
FROM (
    SELECT *, nullif(count(id_text) OVER (PARTITION BY id_text), 0) AS sharing
    FROM (SELECT site_id, connection_no, unit_no, connection_id::VARCHAR || unit_no AS id_text FROM plugs)
)
WHERE problem IS NOT NULL
