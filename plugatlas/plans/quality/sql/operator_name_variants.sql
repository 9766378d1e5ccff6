-- uses: listed=sites
SELECT operatorid, "operator" AS variant,
       first("operator") OVER (PARTITION BY operatorid ORDER BY count(*) DESC, "operator") AS usual_name,
       count(*) AS sites, (sum(count(*)) OVER (PARTITION BY operatorid))::BIGINT AS operator_sites
FROM listed
WHERE operatorid IS NOT NULL AND "operator" IS NOT NULL
GROUP BY operatorid, "operator"
QUALIFY "operator" <> usual_name
