WITH f AS (SELECT file_path, content,
                  regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 1) || '-'
                  || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 2) || '-'
                  || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 3) AS folder_date
           FROM landing_files
           WHERE regexp_matches(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/')
             AND json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY'),
s AS (SELECT * FROM f WHERE folder_date BETWEEN '2024-02-01' AND '2024-02-29'),
e AS (SELECT file_path, folder_date, content, unnest(range(CAST(json_array_length(content, '$.records') AS BIGINT))) AS pos FROM s),
x AS (SELECT file_path, folder_date, pos, json_extract(content, '$.records[' || pos || ']') AS r FROM e)
SELECT file_path, folder_date, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(r, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.id') END AS id
FROM x
