-- uses: equipment
SELECT site_id, connection_id, item.quantity AS quantity, item.powerkw AS powerkw,
       (item.quantity, item.connectiontypeid, item.currenttypeid, item.voltage, item.amps, item.powerkw) AS compared
FROM equipment
WHERE connection_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, connection_id ORDER BY connection_no) = 1
