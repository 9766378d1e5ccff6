-- uses: sites
WITH addresses AS (
    SELECT site_id, ltrim(trim(split_part(addressinfo.postcode, '-', 1), ' '), '0') AS postcode,
           lower(array_to_string(regexp_extract_all(addressinfo.addressline1, '[A-Za-z0-9]+'), ' ')) AS street
    FROM sites
), sets AS (
    SELECT site_id, postcode, list_distinct([street[no:no + 2] FOR no IN range(1, len(street) - 1)]) AS trigrams
    FROM addresses
    WHERE postcode <> '' AND len(street) >= 3
)
SELECT a.site_id AS site_id_a, b.site_id AS site_id_b,
       len(list_intersect(a.trigrams, b.trigrams)) / list_unique(a.trigrams || b.trigrams) AS similarity
FROM sets a JOIN sets b ON a.postcode = b.postcode AND a.site_id < b.site_id
WHERE similarity >= 0.7
