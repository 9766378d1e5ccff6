-- uses: records=poi_snapshot, charger_location, sites=flat_records, equipment
SELECT try_cast(connection_id AS INT) AS evse_id, l.location_id, l.source, connection_id::VARCHAR AS source_evse_id,
       NULL::VARCHAR AS operator_evse_id, NULL::VARCHAR AS ocpi_evse_id, uuid AS chargepoint_id,
       NULL::VARCHAR AS manufacturer, NULL::VARCHAR AS model, l.latitude, l.longitude, l.created, l.modified,
       l.processed, l.commissioned, l.decommissioned
FROM equipment LEFT JOIN charger_location l ON site_id = l.location_id
