WITH d AS (SELECT DISTINCT * FROM run_ledger),
l AS (SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, object, run_id,
             coalesce(watermark_ms, (CASE WHEN regexp_full_match(last_extracted_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(last_extracted_at, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(last_extracted_at, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0) <= 59
      THEN epoch_ms(try_strptime(substr(last_extracted_at, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CASE WHEN regexp_extract(last_extracted_at, '\.(\d{1,6})', 1) = '' THEN 0
                  ELSE CAST(substr(rpad(regexp_extract(last_extracted_at, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
           - CASE WHEN regexp_extract(last_extracted_at, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                  ELSE (CASE WHEN regexp_extract(last_extracted_at, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(last_extracted_at, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                          + CAST(regexp_extract(last_extracted_at, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
 END)) AS wm
      FROM d WHERE last_run_status = 'Success'),
o AS (SELECT *, lag(wm) OVER (PARTITION BY source, object ORDER BY run_id, wm) AS prev_wm FROM l WHERE wm IS NOT NULL),
p AS (SELECT source, object, run_id, wm AS watermark_ms,
             CASE WHEN wm < prev_wm THEN 'backwards'
                  WHEN regexp_full_match(run_id, '\d{8}_\d{6}')
                       AND wm > epoch_ms(try_strptime(run_id, '%Y%m%d_%H%M%S')) + 86400000 THEN 'ahead' END AS problem
      FROM o)
SELECT * FROM p WHERE problem IS NOT NULL
