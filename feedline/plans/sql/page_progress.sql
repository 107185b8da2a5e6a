WITH d AS (SELECT DISTINCT * FROM search_pages),
n AS (SELECT run_id, slice_id, page_number,
             CAST(CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
                       THEN json_array_length(body, '$.results') ELSE 0 END AS BIGINT) AS n_results FROM d)
SELECT a.run_id, a.slice_id, a.page_number, a.n_results,
       CAST(coalesce((SELECT sum(b.n_results) FROM n b WHERE b.run_id = a.run_id AND b.slice_id = a.slice_id
                      AND b.page_number < a.page_number), 0) AS BIGINT) AS records_before
FROM n a
