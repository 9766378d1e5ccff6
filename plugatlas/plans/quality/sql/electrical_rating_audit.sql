-- uses: equipment
SELECT site_id, connection_no, connection_id, item.powerkw AS stated_kw,
       item.voltage * item.amps / 1000 * sqrt(phase) AS expected_kw, stated_kw / expected_kw AS ratio
FROM equipment
WHERE item.voltage > 0 AND item.amps > 0 AND item.powerkw > 0 AND isfinite(item.voltage + item.amps + item.powerkw)
  AND (ratio < 0.7 OR ratio > 1.3)
