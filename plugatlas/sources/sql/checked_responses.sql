-- Every recorded response, with its elements if it is good.
SELECT *, CASE WHEN status_code = 200 AND json_type(document) = 'ARRAY'
                    AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
               THEN json_extract(document, '$[*]') END AS elements
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM api_responses)
