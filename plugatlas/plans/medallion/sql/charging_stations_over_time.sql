-- uses: records=poi_snapshot, flat_records
SELECT planned::DATE AS commissioned, count(try_cast(id AS INT)) AS stations_commissioned
FROM flat_records
WHERE planned IS NOT NULL
GROUP BY ALL
