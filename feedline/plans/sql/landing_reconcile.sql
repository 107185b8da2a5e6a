WITH l AS (SELECT run_id, bool_or(last_run_status = 'Success') AS ok,
                  max(records_extracted) FILTER (WHERE last_run_status = 'Success') AS ledger_count
           FROM run_ledger
           WHERE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) = 'crmhub' AND object = 'contacts' GROUP BY run_id),
f AS (SELECT regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2) AS run_id,
             json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY' AS valid,
             content FROM landing_files WHERE regexp_matches(file_path, '(^|/)contacts_([^/]*)\.json$')),
g AS (SELECT run_id, count(*) AS files,
             sum(CASE WHEN valid THEN TRY_CAST(coalesce(json_extract_string(content, '$.metadata.record_count'),
                                                        json_extract_string(content, '$.metadata.records_count')) AS BIGINT) END) AS meta_count,
             sum(CASE WHEN valid THEN json_array_length(content, '$.records') END) AS parsed_count,
             count(*) FILTER (WHERE NOT valid) AS partial_files
      FROM f GROUP BY run_id)
SELECT run_id,
       CASE WHEN l.ok THEN 'Success' WHEN NOT l.ok THEN 'Failed' END AS ledger_status,
       l.ledger_count, CAST(coalesce(g.files, 0) AS BIGINT) AS files,
       CAST(g.meta_count AS BIGINT) AS meta_count, CAST(g.parsed_count AS BIGINT) AS parsed_count,
       CAST(coalesce(g.partial_files, 0) AS BIGINT) AS partial_files,
       CASE WHEN coalesce(g.files, 0) > 0 AND NOT coalesce(l.ok, false) THEN 'unrecorded'
            WHEN coalesce(g.files, 0) = 0 AND NOT coalesce(l.ok, false) THEN 'failed'
            WHEN l.ok AND coalesce(g.files, 0) = 0 THEN 'not_landed'
            WHEN l.ledger_count = g.parsed_count AND coalesce(g.partial_files, 0) = 0 THEN 'ok'
            ELSE 'mismatch' END AS verdict
FROM l FULL JOIN g USING (run_id)
