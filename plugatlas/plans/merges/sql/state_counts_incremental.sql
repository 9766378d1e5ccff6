-- uses: records=daily_records, sites=flat_records, plugs
SELECT as_of_date, state, power_type, count(*) AS connectors FROM plugs GROUP BY ALL
