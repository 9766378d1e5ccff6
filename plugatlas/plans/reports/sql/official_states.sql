-- The official state of each site that spells one.
-- uses: sites
SELECT site_id, state_code, state_name
FROM (
    SELECT site_id,
           translate(trim(replace(state, '.', ''), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS typed
    FROM sites
)
JOIN state_names ON typed IN (lower(state_code), lower(state_name))
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY typed <> lower(state_code), state_code) = 1
