WITH v AS (SELECT DISTINCT version_id, id, modified_ms, record FROM contact_versions WHERE modified_ms IS NOT NULL),
props AS (SELECT unnest(['email','firstname','lastname','phone','office','student_status','counsellor','country',
                         'lead_source','country_of_passport','interested_destination']) AS property),
o AS (SELECT id, version_id, record, lag(record) OVER (PARTITION BY id ORDER BY modified_ms, version_id) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY modified_ms, version_id) AS rn FROM v)
SELECT id, version_id, property,
       json_extract_string(prev, '$.properties.' || property) AS old_value,
       json_extract_string(record, '$.properties.' || property) AS new_value
FROM o, props
WHERE rn > 1 AND json_extract_string(prev, '$.properties.' || property) IS DISTINCT FROM json_extract_string(record, '$.properties.' || property)
