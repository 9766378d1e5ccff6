-- uses: checked_files
SELECT file_path, verdict, len(elements)::INT AS record_count,
       verdict IN ('unreadable', 'malformed', 'not_array', 'not_records') AS quarantined
FROM checked_files
