-- uses: charger_location, charger_evse, charger_connector
SELECT location_id, operator_location_id, location_type, location_sub_type, name AS location_name, country_code,
       city, county, postal_code, latitude, longitude, status, "operator", owning_company, evse_id, manufacturer,
       model, connector_id, connector_type, power_type, power_kw, commissioned, decommissioned
FROM charger_connector
JOIN (SELECT evse_id, location_id, manufacturer, model FROM charger_evse) USING (evse_id)
JOIN charger_location USING (location_id)
