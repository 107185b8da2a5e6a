WITH v AS (SELECT DISTINCT version_id, id, modified_ms, record FROM contact_versions WHERE modified_ms IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_ms DESC, version_id DESC) AS rn FROM v)
SELECT id, version_id, modified_ms,
       json_extract_string(record, '$.properties.email') AS email,
       json_extract_string(record, '$.properties.firstname') AS firstname,
       json_extract_string(record, '$.properties.lastname') AS lastname,
       json_extract_string(record, '$.properties.student_status') AS student_status
FROM w WHERE rn = 1
