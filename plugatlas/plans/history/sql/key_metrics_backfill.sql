-- The mean is worked out in whole millionths, because DuckDB divides decimals as floats.
-- uses: records=poi_history, plugs, calendar
SELECT snapshot_at, total_charging_stations, connectors,
       (sign(cents) * ((20000 * abs(cents) + rated) // (2 * rated)) * 0.000001)::DECIMAL(11, 6)
           AS average_connector_power,
       unique_operators
FROM (
    SELECT snapshot_at, count(DISTINCT site_id) AS total_charging_stations, count(site_id) AS connectors,
           (100 * sum(power_kw))::HUGEINT AS cents, count(power_kw) AS rated,
           count(DISTINCT "operator") AS unique_operators
    FROM calendar LEFT JOIN plugs USING (snapshot_at)
    GROUP BY snapshot_at
)
