-- uses: plugs
SELECT site_id, connection_no, unit_no, connection_id, state, "operator", connector_type, power_type, phase, power_kw
FROM plugs
