WITH d AS (SELECT DISTINCT * FROM search_pages)
SELECT run_id,
       CAST(coalesce(sum(CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                              THEN json_array_length(body, '$.results') ELSE 0 END)
                     FILTER (WHERE json_valid(body)), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE json_valid(body)) AS pages,
       count(*) FILTER (WHERE NOT json_valid(body)) AS bad_pages
FROM d GROUP BY run_id HAVING count(*) FILTER (WHERE json_valid(body)) > 0
