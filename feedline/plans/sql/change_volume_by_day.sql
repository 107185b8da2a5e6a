WITH v AS (SELECT version_id, any_value(id) AS id, any_value(modified_ms) AS modified_ms,
                  any_value(visible_at) AS visible_at, count(*) AS copies
           FROM contact_versions GROUP BY version_id)
SELECT CAST(make_timestamp(modified_ms * 1000) AS DATE) AS day, sum(copies) AS rows, count(*) AS versions,
       count(DISTINCT id) AS contacts, sum(copies) - count(*) AS repeated,
       count(*) FILTER (WHERE CAST(timezone('UTC', visible_at) AS DATE) > CAST(make_timestamp(modified_ms * 1000) AS DATE)) AS late
FROM v GROUP BY 1
