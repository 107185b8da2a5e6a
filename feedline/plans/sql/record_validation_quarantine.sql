WITH v AS (SELECT version_id, any_value(id) AS id, any_value(modified_ms) AS modified_ms, any_value(record) AS record
           FROM contact_versions GROUP BY version_id),
t AS (SELECT *, json_valid(record) AND json_type(record) = 'OBJECT' AS is_obj FROM v),
lm AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(record, '$.properties.lastmodifieddate') END AS lmt FROM t)
SELECT version_id, id,
  CASE WHEN NOT is_obj THEN 'bad_json'
       WHEN json_type(record, '$.id') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(record, '$.id') IS DISTINCT FROM id THEN 'id_mismatch'
       WHEN json_type(record, '$.properties') IS DISTINCT FROM 'OBJECT' THEN 'no_properties'
       WHEN modified_ms IS NULL OR lmt IS NULL THEN 'no_modified'
       WHEN NOT regexp_full_match(lmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         OR try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL
         OR epoch_ms(try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
            + CASE WHEN regexp_extract(lmt, '\.(\d{1,6})', 1) = '' THEN 0
                   ELSE CAST(substr(rpad(regexp_extract(lmt, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
            - CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                   ELSE (CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                           + CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
            <> modified_ms THEN 'modified_mismatch'
  END AS reason
FROM lm
