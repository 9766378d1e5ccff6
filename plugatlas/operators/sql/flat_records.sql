-- Every row of `records`, with its nested fields lifted and its times parsed.
SELECT *, id AS site_id, operatorinfo.title AS "operator", addressinfo.town AS town,
       addressinfo.stateorprovince AS state, addressinfo.country.isocode AS country_code,
       addressinfo.latitude AS latitude, addressinfo.longitude AS longitude,
       concat_ws(' ', addressinfo.addressline1, addressinfo.addressline2) AS address,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false)
           AS located,
       CASE WHEN strftime(try_strptime(datecreated, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = datecreated
            THEN try_strptime(datecreated, '%Y-%m-%dT%H:%M:%SZ') END AS created,
       CASE WHEN strftime(try_strptime(dateplanned, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = dateplanned
            THEN try_strptime(dateplanned, '%Y-%m-%dT%H:%M:%SZ') END AS planned,
       coalesce(list_sum([greatest(coalesce(c.quantity, 1), 0) FOR c IN connections]), 0)::BIGINT
           AS site_connectors
FROM records
