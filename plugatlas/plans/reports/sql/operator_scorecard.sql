-- uses: sites, site_capacity_summary
SELECT operatorid, first("operator" ORDER BY carried_by DESC, "operator") AS operator_name, count(*) AS sites,
       sum(connectors)::BIGINT AS connectors, sum(fast_connectors)::BIGINT AS fast_connectors,
       sum(total_kw)::DECIMAL(28, 2) AS total_kw,
       sum(connectors) / nullif(sum(sum(connectors)) OVER (), 0) AS connector_share
FROM (SELECT *, count("operator") OVER (PARTITION BY operatorid, "operator") AS carried_by FROM sites)
JOIN site_capacity_summary USING (site_id)
GROUP BY operatorid
