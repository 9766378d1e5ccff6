-- uses: checked_responses
SELECT run_at, country_code, status_code,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'not_served'
            WHEN body IS NULL THEN 'unreadable'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
            WHEN elements IS NULL THEN 'not_records'
            WHEN len(elements) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       count(*) AS requests, count(*) FILTER (len(elements) >= max_results) AS capped_requests,
       coalesce(sum(len(elements)), 0)::BIGINT AS records, min(request_id) AS first_request_id
FROM checked_responses
GROUP BY ALL
