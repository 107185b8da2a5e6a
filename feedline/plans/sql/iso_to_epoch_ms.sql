WITH t AS (SELECT last_extracted_at AS text FROM scan_requests WHERE last_extracted_at IS NOT NULL
           UNION SELECT last_extracted_at FROM run_ledger WHERE last_extracted_at IS NOT NULL),
m AS (SELECT text, (CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(text, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(text, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0) <= 59
      THEN epoch_ms(try_strptime(substr(text, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CASE WHEN regexp_extract(text, '\.(\d{1,6})', 1) = '' THEN 0
                  ELSE CAST(substr(rpad(regexp_extract(text, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
           - CASE WHEN regexp_extract(text, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                  ELSE (CASE WHEN regexp_extract(text, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(text, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                          + CAST(regexp_extract(text, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
 END) AS ms FROM t)
SELECT text, ms AS epoch_ms,
       CASE WHEN text = '' THEN 'empty' WHEN ms IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM m
