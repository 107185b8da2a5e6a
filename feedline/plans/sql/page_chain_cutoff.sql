WITH d AS (SELECT DISTINCT * FROM search_pages),
s AS (SELECT run_id, slice_id, page_number,
             NOT json_valid(body)
             OR json_type(body, '$.results') IS DISTINCT FROM 'ARRAY'
             OR json_array_length(body, '$.results') = 0
             OR json_type(body, '$.paging.next.after') IS NULL
             OR json_type(body, '$.paging.next.after') IN ('NULL', 'OBJECT', 'ARRAY')
             OR json_extract_string(body, '$.paging.next.after') = '' AS is_stop
      FROM d)
SELECT a.run_id, a.slice_id, a.page_number, a.is_stop,
       NOT EXISTS (SELECT 1 FROM s b WHERE b.run_id = a.run_id AND b.slice_id = a.slice_id
                   AND b.page_number < a.page_number AND b.is_stop) AS kept
FROM s a
