-- Every landed file with its verdict, and its elements if it can be loaded.
SELECT *, split_part(file_path, '/', 1) AS folder,
       CASE WHEN NOT ends_with(file_path, '.json') THEN 'ignored'
            WHEN file_text IS NULL THEN 'unreadable'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) <> ['OBJECT'] THEN 'not_records'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('ok', 'empty'), json_extract(document, '$[*]'), NULL) AS elements
FROM (SELECT *, if(json_valid(file_text), file_text, NULL) AS document FROM landing_files)
