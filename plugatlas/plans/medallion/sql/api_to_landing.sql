-- uses: checked_responses
SELECT run_at, strftime(timezone('UTC', run_at), '%Y-%m-%dT%H_%M_%SZ') AS snapshot_name, count(*) AS requests,
       count(*) FILTER (elements IS NULL) AS failed_requests,
       count(*) FILTER (len(elements) >= max_results) AS capped_requests,
       failed_requests = 0 AS landed, if(landed, sum(len(elements)), 0)::BIGINT AS records_landed
FROM checked_responses
GROUP BY run_at
