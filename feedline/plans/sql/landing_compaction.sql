WITH f AS (SELECT file_path, content,
                  regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 1) || '-'
                  || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 2) || '-'
                  || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 3) AS folder_date
           FROM landing_files
           WHERE regexp_matches(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/')
             AND json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY'),
e AS (SELECT folder_date, content, unnest(range(CAST(json_array_length(content, '$.records') AS BIGINT))) AS pos FROM f),
x AS (SELECT folder_date, json_extract_string(content, '$.metadata.run_id') AS run_id,
             json_extract(content, '$.records[' || pos || ']') AS r FROM e)
SELECT folder_date, run_id,
       CASE WHEN json_type(r, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.id') END AS id,
       CAST(r AS VARCHAR) AS record
FROM x
