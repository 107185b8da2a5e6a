WITH ok AS (SELECT DISTINCT run_id FROM run_ledger
            WHERE lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) = 'crmhub' AND object = 'contacts'
              AND last_run_status = 'Success'),
f AS (SELECT file_path, content FROM landing_files
      WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY'
        AND regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2) IN (SELECT run_id FROM ok)),
e AS (SELECT file_path, content, unnest(range(CAST(json_array_length(content, '$.records') AS BIGINT))) AS pos FROM f),
x AS (SELECT file_path, pos, json_extract_string(content, '$.metadata.run_id') AS run_id,
             json_extract(content, '$.records[' || pos || ']') AS r FROM e)
SELECT file_path, run_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(r, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.id') END AS id,
       CAST(r AS VARCHAR) AS record
FROM x
