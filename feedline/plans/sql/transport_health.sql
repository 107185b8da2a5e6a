WITH d AS (SELECT DISTINCT * FROM transport_log)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND coalesce(json_valid(body), false)) AS ok,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND NOT coalesce(json_valid(body), false)) AS bad_body,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status <> 429) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(DISTINCT request_id) AS requests
FROM d GROUP BY 1
