-- One typed site record per element of `documents`.
SELECT * EXCLUDE (element), unnest(json_transform(element, '{
    "ID": "BIGINT", "UUID": "VARCHAR", "OperatorID": "BIGINT", "DateCreated": "VARCHAR", "DatePlanned": "VARCHAR",
    "AddressInfo": {"AddressLine1": "VARCHAR", "AddressLine2": "VARCHAR", "Town": "VARCHAR",
                    "StateOrProvince": "VARCHAR", "Postcode": "VARCHAR", "Latitude": "DOUBLE",
                    "Longitude": "DOUBLE", "Country": {"ISOCode": "VARCHAR"}},
    "OperatorInfo": {"Title": "VARCHAR"},
    "Connections": [{"ID": "BIGINT", "Quantity": "BIGINT", "ConnectionTypeID": "BIGINT",
                     "ConnectionType": {"FormalName": "VARCHAR", "Title": "VARCHAR"},
                     "CurrentTypeID": "BIGINT", "CurrentType": {"Title": "VARCHAR"},
                     "Voltage": "DOUBLE", "Amps": "DOUBLE", "PowerKW": "DOUBLE"}]}'))
FROM (
    SELECT COLUMNS(lambda name: name NOT IN ('elements', 'document', 'body', 'file_text')),
           unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS record_no
    FROM documents
)
