WITH l AS (SELECT run_id, bool_or(last_run_status = 'Success') AS ok FROM run_ledger
           WHERE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) = 'crmhub' AND object = 'contacts' GROUP BY run_id),
f AS (SELECT file_path, size_bytes,
             CASE WHEN regexp_matches(file_path, '(^|/)contacts_([^/]*)\.json$')
                  THEN regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2) END AS run_id
      FROM landing_files)
SELECT f.file_path, f.run_id, CASE WHEN l.ok IS NULL THEN 'absent' ELSE 'failed' END AS ledger_state, f.size_bytes
FROM f LEFT JOIN l USING (run_id) WHERE l.ok IS NULL OR NOT l.ok
