WITH d AS (SELECT DISTINCT * FROM run_ledger),
l AS (SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, * EXCLUDE (source) FROM d),
r AS (SELECT source, object, run_id, bool_or(last_run_status = 'Success') AS ok,
             max(records_extracted) FILTER (WHERE last_run_status = 'Success') AS rec, min(error) AS err
      FROM l GROUP BY ALL),
f AS (SELECT regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2) AS run_id, min(file_path) AS path
      FROM landing_files WHERE regexp_matches(file_path, '(^|/)contacts_([^/]*)\.json$') GROUP BY 1)
SELECT r.source, r.object, r.run_id, CASE WHEN ok THEN 'Success' ELSE 'Failed' END AS status,
       CAST(CASE WHEN ok THEN rec ELSE 0 END AS BIGINT) AS records_extracted,
       CASE WHEN ok AND r.object = 'contacts' THEN f.path END AS path,
       CASE WHEN NOT ok THEN err END AS error,
       r.object = 'contacts' AND f.path IS NOT NULL AS landed
FROM r LEFT JOIN f USING (run_id)
