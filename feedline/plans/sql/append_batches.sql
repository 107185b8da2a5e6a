WITH landed AS (
  SELECT content AS doc, '$.records' AS path, 'landed' AS origin FROM landing_files
  WHERE json_valid(content) AND json_type(content, '$.records') = 'ARRAY'),
scanned AS (
  SELECT body AS doc, '$.results' AS path, 'scanned' AS origin FROM (SELECT DISTINCT * FROM search_pages)
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
docs AS (SELECT * FROM landed UNION ALL SELECT * FROM scanned),
e AS (SELECT origin, unnest(CAST(json_extract(doc, path) AS JSON[])) AS r FROM docs),
t AS (SELECT origin, r, CASE WHEN json_type(r, '$.properties.lastmodifieddate') = 'VARCHAR'
                             THEN json_extract_string(r, '$.properties.lastmodifieddate') END AS lmt FROM e)
SELECT origin,
       CASE WHEN json_type(r, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.id') END AS id,
       CASE WHEN regexp_full_match(lmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 AND try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
            THEN epoch_ms(try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                 + CASE WHEN regexp_extract(lmt, '\.(\d{1,6})', 1) = '' THEN 0
                        ELSE CAST(substr(rpad(regexp_extract(lmt, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
                 - CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                        ELSE (CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                                + CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
       END AS modified_ms
FROM t
