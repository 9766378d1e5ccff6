-- uses: plugs
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY connectors DESC, operatorid))::INT AS place, operatorid,
       connectors, share, sum(share * share) OVER (PARTITION BY state) AS concentration
FROM (
    SELECT state, operatorid, count(*) AS connectors, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
    FROM plugs
    WHERE operatorid IS NOT NULL
    GROUP BY state, operatorid
)
QUALIFY place <= 3
