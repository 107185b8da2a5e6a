SELECT source AS source_raw, lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source, count(*) AS rows
FROM run_ledger GROUP BY run_ledger.source
