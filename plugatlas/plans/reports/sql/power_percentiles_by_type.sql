-- uses: plugs
SELECT connector_type, power_type, n AS connectors, kw[1] AS min_kw, kw[(n + 3) // 4] AS p25_kw,
       kw[(n + 1) // 2] AS median_kw, kw[(9 * n + 9) // 10] AS p90_kw, kw[n] AS max_kw
FROM (
    SELECT connector_type, power_type, count(*) AS n, list(power_kw ORDER BY power_kw) AS kw
    FROM plugs
    WHERE power_kw IS NOT NULL
    GROUP BY ALL
)
