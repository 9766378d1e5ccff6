-- uses: sites, site_capacity_summary
SELECT (3 - grouping(country_code) - grouping(state) - grouping(town))::INT AS depth, country_code, state, town,
       count(*) AS sites, coalesce(sum(connectors), 0)::BIGINT AS connectors, sum(total_kw)::DECIMAL(28, 2) AS total_kw
FROM sites JOIN site_capacity_summary USING (site_id)
GROUP BY ROLLUP (country_code, state, town)
