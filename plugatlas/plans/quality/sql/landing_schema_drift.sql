-- uses: fields=landing_schema_inference
SELECT step.folder, paths.field_path, previous_folder,
       CASE WHEN old.folder IS NULL THEN 'added' WHEN new.folder IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
       old.inferred_type AS old_type, new.inferred_type AS new_type
FROM (SELECT folder, lag(folder) OVER (ORDER BY folder) AS previous_folder FROM fields GROUP BY folder) step
JOIN (SELECT DISTINCT field_path FROM fields) paths ON previous_folder IS NOT NULL
LEFT JOIN fields old ON old.folder = previous_folder AND old.field_path = paths.field_path
LEFT JOIN fields new ON new.folder = step.folder AND new.field_path = paths.field_path
WHERE old_type IS DISTINCT FROM new_type
