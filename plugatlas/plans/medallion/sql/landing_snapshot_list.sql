-- uses: checked_files
WITH folders AS (
    SELECT folder, count(*) FILTER (verdict <> 'ignored') AS json_files,
           count(*) FILTER (verdict = 'ignored') AS ignored_files,
           coalesce(sum(strlen(file_text)) FILTER (verdict <> 'ignored'), 0)::BIGINT AS json_bytes,
           last(file_path ORDER BY modified_at, file_path) FILTER (verdict <> 'ignored') AS newest_file,
           max(modified_at) FILTER (verdict <> 'ignored') AS newest_modified_at
    FROM checked_files
    GROUP BY folder
    HAVING json_files > 0
)
SELECT *, row_number() OVER (ORDER BY newest_modified_at DESC, newest_file DESC) = 1 AS is_latest FROM folders
