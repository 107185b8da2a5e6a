WITH d AS (SELECT DISTINCT * FROM run_ledger),
l AS (SELECT lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, object, run_id, last_run_status,
             records_extracted, batch_id FROM d),
r AS (SELECT source, object, run_id, bool_or(last_run_status = 'Success') AS ok FROM l GROUP BY ALL)
SELECT r.source, r.object, count(*) AS runs,
       count(*) FILTER (WHERE ok) AS successes,
       count(*) FILTER (WHERE NOT ok) AS failures,
       CAST(coalesce((SELECT sum(records_extracted) FROM l WHERE l.source = r.source AND l.object = r.object
                      AND l.last_run_status = 'Success'), 0) AS BIGINT) AS records,
       (SELECT count(DISTINCT batch_id) FROM l WHERE l.source = r.source AND l.object = r.object) AS stream_batches,
       max(run_id) FILTER (WHERE ok) AS last_success_run
FROM r GROUP BY r.source, r.object
