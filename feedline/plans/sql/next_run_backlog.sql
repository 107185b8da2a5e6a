-- What the next run of the contacts feed would pull at the clock 2024-04-01T00:00:00Z (1711929600000 ms).
WITH wr AS (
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
  best AS (
    SELECT source, object, run_id, wm,
           row_number() OVER (PARTITION BY source, object ORDER BY run_id DESC, wm DESC NULLS LAST) AS rn
    FROM l WHERE last_run_status = 'Success')
  SELECT f.source, f.object, b.wm AS watermark_ms,
         CASE WHEN b.run_id IS NULL THEN 'full_load' WHEN b.wm IS NULL THEN 'unreadable' ELSE 'incremental' END AS state
  FROM feeds f LEFT JOIN (SELECT * FROM best WHERE rn = 1) b USING (source, object)
),
f AS (
  SELECT coalesce((SELECT state FROM wr WHERE source = 'crmhub' AND object = 'contacts'), 'full_load') AS state,
         (SELECT watermark_ms FROM wr WHERE source = 'crmhub' AND object = 'contacts') AS wm),
b AS (
  SELECT count(*) AS n, min(v.modified_ms) AS lo, max(v.modified_ms) AS hi
  FROM contact_versions v, f
  WHERE (f.wm IS NULL AND (v.modified_ms IS NULL OR v.modified_ms < 1711929600000))
     OR (v.modified_ms >= f.wm AND v.modified_ms < 1711929600000))
SELECT 'crmhub' AS source, 'contacts' AS object, f.state, f.wm AS watermark_ms, 1711929600000 AS until_ms,
       CASE WHEN f.state = 'unreadable' THEN NULL ELSE b.n END AS pending_records,
       CASE WHEN f.state = 'unreadable' THEN NULL ELSE greatest(1, CAST(ceil(b.n / 100.0) AS BIGINT)) END AS search_requests,
       CASE WHEN f.state = 'unreadable' THEN NULL ELSE b.lo END AS oldest_pending_ms,
       CASE WHEN f.state = 'unreadable' THEN NULL ELSE b.hi END AS newest_pending_ms,
       1711929600000 - f.wm AS staleness_ms
FROM f, b
