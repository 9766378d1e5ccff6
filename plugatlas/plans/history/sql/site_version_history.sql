-- Absence counts as a state of its own, which ends the version before it.
-- uses: presence
WITH turns AS (
    SELECT *, (present, operatorid, addressinfo.addressline1, state, latitude, longitude, site_connectors) AS tracked
    FROM presence
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY site_id ORDER BY snapshot_at)
)
SELECT site_id, (count(id) OVER in_order)::INT AS version_no, operatorid, addressinfo.addressline1 AS address_line,
       state, latitude, longitude, site_connectors AS connectors, snapshot_at AS valid_from,
       lead(snapshot_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY site_id ORDER BY snapshot_at)
QUALIFY present
