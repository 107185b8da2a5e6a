WITH d AS (SELECT DISTINCT * FROM search_pages),
r AS (SELECT run_id, slice_id, page_number,
             CASE WHEN NOT json_valid(body) THEN 'invalid_json'
                  WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                  WHEN json_type(body, '$.results') = 'OBJECT' THEN 'results_object' END AS reason
      FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
