-- uses: sites
WITH dated AS (
    SELECT country_code, date_trunc('month', planned)::DATE AS month, site_connectors
    FROM sites
    WHERE planned IS NOT NULL
), months AS (
    SELECT country_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY country_code
)
SELECT months.country_code, month_start, count(month) AS new_sites,
       coalesce(sum(site_connectors), 0)::BIGINT AS new_connectors,
       (sum(count(month)) OVER so_far)::BIGINT AS total_sites,
       (sum(sum(site_connectors)) OVER so_far)::BIGINT AS total_connectors
FROM months LEFT JOIN dated ON month = month_start AND months.country_code IS NOT DISTINCT FROM dated.country_code
GROUP BY months.country_code, month_start
WINDOW so_far AS (PARTITION BY months.country_code ORDER BY month_start)
