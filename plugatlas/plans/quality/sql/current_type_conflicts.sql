-- uses: plugs
SELECT item.currenttypeid AS currenttypeid, power_type,
       CASE WHEN currenttypeid IN (10, 20) THEN 'AC' WHEN currenttypeid = 30 THEN 'DC' END AS type_of_code,
       count(*) AS connectors, count(DISTINCT site_id) AS sites
FROM plugs
WHERE (type_of_code = power_type) IS NOT TRUE AND (currenttypeid IS NOT NULL OR power_type IS NOT NULL)
GROUP BY ALL
