WITH t AS (SELECT DISTINCT retry_after FROM transport_log WHERE status = 429),
v AS (SELECT retry_after, regexp_replace(retry_after, '^\s+|\s+$', '', 'g') AS s FROM t)
SELECT retry_after,
       CAST(CASE WHEN regexp_full_match(s, '[0-9]+') THEN CAST(s AS BIGINT) ELSE 10 END AS BIGINT) AS wait_s,
       coalesce(regexp_full_match(s, '[0-9]+'), false) AS valid
FROM v
