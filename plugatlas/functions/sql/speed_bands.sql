-- The rows of `rated`, each with its speed band, going down from the highest power.
SELECT *, CASE
    WHEN power_kw > 350 THEN 'Ultra Rapid+'
    WHEN power_kw > 150 THEN 'Ultra Rapid (High Power)'
    WHEN power_kw >= 101 THEN 'Rapid (Ultra Fast)'
    WHEN power_kw >= 50 THEN if(power_kw <= 100, 'Fast', NULL)
    WHEN power_kw >= 3 AND power_kw <= 6 THEN 'Low Power'
    WHEN power_kw >= 0 AND power_kw <= 2 THEN 'Ultra Low Power'
    WHEN power_type = 'DC' AND power_kw <= 49 OR power_type = 'AC' AND power_kw >= 7 AND power_kw <= 43 THEN 'Slow'
    WHEN power_kw IS NULL THEN 'Unknown Power'
END AS charging_speed
FROM rated
