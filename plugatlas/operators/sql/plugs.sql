-- One row per connector.
-- uses: equipment
SELECT *, unnest(range(1, units + 1))::INT AS unit_no FROM equipment
