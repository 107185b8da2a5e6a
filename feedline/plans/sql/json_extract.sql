WITH d AS (SELECT DISTINCT * FROM search_pages)
SELECT run_id, slice_id, page_number, json_valid(body) AS valid,
       CASE WHEN json_valid(body) AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(body, '$.total') AS BIGINT)
            WHEN json_valid(body) AND json_type(body, '$.total') = 'DOUBLE'
                 AND CAST(json_extract(body, '$.total') AS DOUBLE) = floor(CAST(json_extract(body, '$.total') AS DOUBLE))
            THEN CAST(CAST(json_extract(body, '$.total') AS DOUBLE) AS BIGINT) END AS total,
       CASE WHEN json_valid(body) AND json_type(body, '$.paging.next.after') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(body, '$.paging.next.after') END AS after,
       CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.results') AS INTEGER) END AS n_results,
       CASE WHEN json_valid(body) AND json_type(body, '$.results[0].id') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(body, '$.results[0].id') END AS first_id,
       CASE WHEN json_valid(body) AND json_type(body, '$.results[0].properties.email') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(body, '$.results[0].properties.email') END AS first_email
FROM d
