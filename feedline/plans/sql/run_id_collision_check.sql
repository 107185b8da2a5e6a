WITH d AS (SELECT DISTINCT * FROM run_ledger),
l AS (SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, * EXCLUDE (source) FROM d)
SELECT source, object, run_id, count(*) AS rows,
       string_agg(DISTINCT last_run_status, ',' ORDER BY last_run_status) AS statuses
FROM l GROUP BY source, object, run_id HAVING count(*) >= 2
