-- uses: sites, equipment
SELECT operatorid, field_name, count(subject) AS examined, count(*) FILTER (regexp_matches(value, '[^ ]')) AS filled,
       filled / nullif(examined, 0) AS filled_share
FROM (
    SELECT operatorid, site_id AS subject,
           unnest(['uuid', 'dateplanned', 'addressline1', 'town', 'stateorprovince', 'postcode', 'latitude'])
               AS field_name,
           unnest([uuid, dateplanned, addressinfo.addressline1, town, state, addressinfo.postcode, latitude::VARCHAR])
               AS value
    FROM sites
    UNION ALL
    SELECT sites.operatorid, connection_no, unnest(['quantity', 'currenttypeid', 'voltage', 'amps', 'powerkw']),
           unnest([item.quantity, item.currenttypeid, item.voltage, item.amps, item.powerkw])::VARCHAR
    FROM sites LEFT JOIN equipment USING (site_id)
)
GROUP BY operatorid, field_name
