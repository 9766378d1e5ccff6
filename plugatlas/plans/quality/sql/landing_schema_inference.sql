-- uses: checked_files
WITH fields AS (
    SELECT folder, regexp_replace(fullkey, '\[\d+\]', '', 'g')[3:] AS field_path, nullif(type, 'NULL') AS kind
    FROM (SELECT folder, document FROM checked_files WHERE verdict = 'ok'), json_tree(document)
    WHERE fullkey <> '$' AND NOT ends_with(fullkey, ']')
)
SELECT folder, field_path,
       CASE WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(kind) AS filled_values
FROM fields
GROUP BY folder, field_path
