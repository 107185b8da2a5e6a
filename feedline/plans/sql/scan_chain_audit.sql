WITH RECURSIVE b AS (
  SELECT run_id, slice_id, page_number, json_valid(body) AS valid,
         CASE WHEN json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
              THEN json_array_length(body, '$.results') ELSE 0 END AS n,
         CASE WHEN json_valid(body) AND json_type(body, '$.paging.next.after') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                   AND json_extract_string(body, '$.paging.next.after') <> ''
              THEN json_extract_string(body, '$.paging.next.after') END AS cursor
  FROM (SELECT DISTINCT run_id, slice_id, page_number, body FROM search_pages)),
d AS (SELECT run_id, slice_id, page_number, count(*) AS bodies, bool_and(valid) AS valid, sum(n) AS n,
             bool_or(n = 0 OR cursor IS NULL) AS stop, list(cursor) FILTER (WHERE cursor IS NOT NULL) AS cursors
      FROM b GROUP BY ALL),
chains AS (SELECT DISTINCT run_id, slice_id FROM d),
w AS (
  SELECT run_id, slice_id, 1 AS pn, CAST([] AS VARCHAR[]) AS prev_cursors, 0 AS pages_read, CAST(0 AS BIGINT) AS records,
         CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS problem
  FROM chains
  UNION ALL
  SELECT w.run_id, w.slice_id, w.pn + 1, coalesce(p.cursors, []),
         w.pages_read + coalesce(p.bodies, 0),
         w.records + coalesce(p.n, 0),
         CASE WHEN p.page_number IS NULL THEN 'gap'
              WHEN NOT p.valid THEN 'corrupt'
              WHEN p.stop THEN 'ok' END,
         coalesce(w.problem, CASE WHEN p.valid AND len(list_intersect(coalesce(p.cursors, []), w.prev_cursors)) > 0 THEN 'repeated_cursor' END)
  FROM w LEFT JOIN d p ON p.run_id = w.run_id AND p.slice_id = w.slice_id AND p.page_number = w.pn
  WHERE w.status IS NULL)
SELECT run_id, slice_id, CAST(pages_read AS INTEGER) AS pages_read, records, coalesce(problem, status) AS status FROM w WHERE status IS NOT NULL
