SELECT CAST(date_trunc('week', make_timestamp(modified_ms * 1000)) AS DATE) AS week_start, count(*) AS rows,
       CAST(count(DISTINCT id) AS DOUBLE) AS approx_contacts
FROM contact_versions WHERE modified_ms IS NOT NULL GROUP BY 1
