-- uses: records=poi_snapshot, charger_evse, sites=flat_records, equipment, plugs
SELECT try_cast(p.connection_id::VARCHAR || p.unit_no AS INT) AS connector_id,
       try_cast(p.connection_id AS INT) AS evse_id, e.source,
       p.item.connectiontype.formalname AS source_connector_id, NULL::VARCHAR AS operator_connector_id,
       p.item.connectiontypeid::VARCHAR AS ocpi_connector_id, p.connector_type, twin.power_type, p.phase,
       try_cast(trunc(p.item.voltage) AS INT) AS voltage, try_cast(trunc(p.item.amps) AS INT) AS amperage,
       p.power_kw, e.created, e.modified, e.processed
FROM plugs p
LEFT JOIN equipment twin ON try_cast(p.connection_id AS INT) = twin.connection_id
LEFT JOIN charger_evse e ON p.connection_id = e.evse_id
