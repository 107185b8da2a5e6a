WITH f AS (SELECT file_path, content FROM landing_files
           WHERE json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY'),
e AS (SELECT file_path, content, unnest(range(CAST(json_array_length(content, '$.records') AS BIGINT))) AS pos FROM f),
x AS (SELECT file_path, pos, json_extract(content, '$.records[' || pos || ']') AS r FROM e),
t AS (SELECT file_path, pos,
             CASE WHEN json_type(r, '$.id') = 'VARCHAR' THEN json_extract_string(r, '$.id') END AS id,
             CASE WHEN json_type(r, '$.properties.lastmodifieddate') = 'VARCHAR' THEN json_extract_string(r, '$.properties.lastmodifieddate') END AS lmt,
             CASE WHEN json_type(r, '$.properties.createdate') = 'VARCHAR' THEN json_extract_string(r, '$.properties.createdate') END AS cdt,
             CASE WHEN json_type(r, '$.properties.email') = 'VARCHAR' THEN json_extract_string(r, '$.properties.email') END AS email,
             CASE WHEN json_type(r, '$.properties.firstname') = 'VARCHAR' THEN json_extract_string(r, '$.properties.firstname') END AS firstname,
             CASE WHEN json_type(r, '$.properties.lastname') = 'VARCHAR' THEN json_extract_string(r, '$.properties.lastname') END AS lastname,
             CASE WHEN json_type(r, '$.archived') = 'BOOLEAN' THEN CAST(json_extract(r, '$.archived') AS BOOLEAN) END AS archived
      FROM x),
m AS (SELECT *, (CASE WHEN regexp_full_match(lmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0) <= 59
      THEN epoch_ms(try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CASE WHEN regexp_extract(lmt, '\.(\d{1,6})', 1) = '' THEN 0
                  ELSE CAST(substr(rpad(regexp_extract(lmt, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
           - CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                  ELSE (CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                          + CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
 END) AS modified_ms, (CASE WHEN regexp_full_match(cdt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(cdt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(cdt, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0) <= 59
      THEN epoch_ms(try_strptime(substr(cdt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CASE WHEN regexp_extract(cdt, '\.(\d{1,6})', 1) = '' THEN 0
                  ELSE CAST(substr(rpad(regexp_extract(cdt, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
           - CASE WHEN regexp_extract(cdt, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                  ELSE (CASE WHEN regexp_extract(cdt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(cdt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                          + CAST(regexp_extract(cdt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
 END) AS created_ms FROM t)
SELECT file_path, CAST(pos AS INTEGER) AS pos, id, modified_ms, email, firstname, lastname, created_ms, archived
FROM m WHERE id IS NOT NULL AND modified_ms IS NOT NULL
