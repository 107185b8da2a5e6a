WITH r AS (SELECT DISTINCT run_id FROM run_ledger WHERE object = 'contacts'),
v AS (SELECT run_id, regexp_full_match(run_id, '\d{8}_\d{6}') AND try_strptime(run_id, '%Y%m%d_%H%M%S') IS NOT NULL AS ok FROM r)
SELECT run_id,
       CASE WHEN ok THEN 'raw/crmhub/year=' || substr(run_id, 1, 4) || '/month=' || substr(run_id, 5, 2) || '/day='
                         || substr(run_id, 7, 2) || '/contacts_' || run_id || '.json' END AS key,
       CASE WHEN ok THEN 'z_test_data/year=' || substr(run_id, 1, 4) || '/month=' || substr(run_id, 5, 2) || '/day='
                         || substr(run_id, 7, 2) || '/contacts_' || run_id || '.json' END AS local_key,
       CASE WHEN ok THEN 's3://landing/raw/crmhub/year=' || substr(run_id, 1, 4) || '/month=' || substr(run_id, 5, 2)
                         || '/day=' || substr(run_id, 7, 2) || '/contacts_' || run_id || '.json' END AS uri
FROM v
