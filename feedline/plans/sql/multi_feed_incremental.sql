WITH l AS (
  SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, object, run_id, last_run_status,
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
  FROM run_ledger),
feeds AS (SELECT DISTINCT source, object FROM l),
best AS (SELECT source, object, run_id, wm,
                row_number() OVER (PARTITION BY source, object ORDER BY run_id DESC, wm DESC NULLS LAST) AS rn
         FROM l WHERE last_run_status = 'Success'),
f AS (SELECT feeds.source, feeds.object, b.run_id AS best_run, b.wm
      FROM feeds LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (source, object))
SELECT source, object, CASE WHEN best_run IS NULL THEN NULL ELSE wm END AS since_ms,
       CASE WHEN best_run IS NOT NULL AND wm IS NULL THEN 'Failed' ELSE 'Success' END AS status,
       CAST(CASE WHEN best_run IS NOT NULL AND wm IS NULL THEN 0
                 WHEN object <> 'contacts' THEN 0
                 WHEN best_run IS NULL THEN (SELECT count(*) FROM contact_versions
                                             WHERE modified_ms < 1711929600000 OR modified_ms IS NULL)
                 ELSE (SELECT count(*) FROM contact_versions WHERE modified_ms >= f.wm AND modified_ms < 1711929600000)
            END AS BIGINT) AS records_extracted
FROM f
