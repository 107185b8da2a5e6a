WITH f AS (SELECT file_path, content, json_valid(content) AND json_type(content) = 'OBJECT'
                  AND json_type(content, '$.records') = 'ARRAY' AS ok FROM landing_files),
r AS (SELECT file_path, unnest(CAST(json_extract(content, '$.records') AS JSON[])) AS r FROM f WHERE ok),
g AS (SELECT file_path, count(*) AS n, count(*) FILTER (WHERE json_extract_string(r, '$.id') IN (
             SELECT id FROM contact_lifecycle WHERE kind = 'erased')) AS gone FROM r GROUP BY file_path),
x AS (SELECT f.file_path, ok, coalesce(n, 0) AS n, coalesce(gone, 0) AS gone,
             CASE WHEN ok THEN TRY_CAST(coalesce(json_extract_string(content, '$.metadata.record_count'),
                                    json_extract_string(content, '$.metadata.records_count')) AS BIGINT) END AS told
      FROM f LEFT JOIN g USING (file_path))
SELECT file_path, CASE WHEN NOT coalesce(ok, false) THEN 'dropped' WHEN gone > 0 THEN 'rewritten' ELSE 'kept' END AS action,
       CASE WHEN ok THEN gone END AS removed, CASE WHEN ok THEN n - gone END AS remaining,
       CASE WHEN ok AND gone > 0 THEN n - gone WHEN ok THEN told END AS meta_count
FROM x
