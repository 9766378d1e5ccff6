-- The mean is worked out in whole millionths, because DuckDB divides decimals as floats.
-- uses: charger_master_info
SELECT total_charging_stations,
       (sign(cents) * ((20000 * abs(cents) + rated) // (2 * rated)) * 0.000001)::DECIMAL(11, 6)
           AS average_connector_power,
       unique_operators
FROM (
    SELECT count(DISTINCT location_id) AS total_charging_stations, (100 * sum(power_kw))::HUGEINT AS cents,
           count(power_kw) AS rated, count(DISTINCT "operator") AS unique_operators
    FROM charger_master_info
)
