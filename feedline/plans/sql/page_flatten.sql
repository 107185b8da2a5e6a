WITH d AS (SELECT DISTINCT * FROM search_pages),
single AS (SELECT run_id, slice_id, page_number FROM d GROUP BY ALL HAVING count(*) = 1),
ok AS (SELECT d.* FROM d JOIN single USING (run_id, slice_id, page_number)
       WHERE json_valid(d.body) AND json_type(d.body, '$.results') = 'ARRAY'),
e AS (SELECT run_id, slice_id, page_number, body,
             unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM ok),
x AS (SELECT run_id, slice_id, page_number, pos, json_extract(body, '$.results[' || pos || ']') AS r FROM e),
t AS (SELECT *, CASE WHEN json_type(r, '$.properties.lastmodifieddate') = 'VARCHAR'
                     THEN json_extract_string(r, '$.properties.lastmodifieddate') END AS lmt FROM x)
SELECT run_id, slice_id, page_number, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(r, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(r, '$.id') END AS id,
       CASE WHEN regexp_full_match(lmt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                 AND try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
            THEN epoch_ms(try_strptime(substr(lmt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                 + CASE WHEN regexp_extract(lmt, '\.(\d{1,6})', 1) = '' THEN 0
                        ELSE CAST(substr(rpad(regexp_extract(lmt, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
                 - CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                        ELSE (CASE WHEN regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                                + CAST(regexp_extract(lmt, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
       END AS modified_ms,
       CAST(r AS VARCHAR) AS record
FROM t
