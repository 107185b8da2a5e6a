WITH v AS (SELECT version_id, any_value(id) AS id, any_value(record) AS record FROM contact_versions GROUP BY version_id),
     e AS (SELECT version_id, id, json_extract_string(record, '$.properties.email') AS email_raw FROM v),
     n AS (SELECT *, nullif(lower(regexp_replace(email_raw, '^\s+|\s+$', '', 'g')), '') AS email FROM e)
SELECT version_id, id, email_raw, email,
       coalesce(regexp_full_match(email, '[^@]+@[^@]*\.[^@]*'), false) AS valid
FROM n
