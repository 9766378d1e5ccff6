-- One row per connection of `sites`, decoded.
-- uses: sites
SELECT * EXCLUDE (connections), item.id AS connection_id, item.connectiontype.title AS connector_type,
       greatest(coalesce(item.quantity, 1), 0) AS units,
       try_cast(item.powerkw::VARCHAR AS DECIMAL(7, 2)) AS power_kw,
       regexp_replace(item.currenttype.title, 'AC \(.*\)', 'AC', 'g') AS power_type,
       CASE WHEN item.currenttypeid = 20 THEN 3 ELSE 1 END AS phase
FROM (SELECT *, unnest(connections) AS item, generate_subscripts(connections, 1)::INT AS connection_no FROM sites)
