WITH v AS (
  SELECT DISTINCT version_id, id, modified_ms,
         nullif(lower(trim(json_extract_string(record, '$.properties.lead_source'), E' \t\n\r')), '') AS lead_source,
         lower(trim(json_extract_string(record, '$.properties.student_status'), E' \t\n\r')) AS status
  FROM contact_versions WHERE modified_ms IS NOT NULL),
c AS (
  SELECT id, arg_min(lead_source, (modified_ms, version_id)) FILTER (WHERE lead_source IS NOT NULL) AS lead_source,
         min(modified_ms) FILTER (WHERE status = 'enrolled') - min(modified_ms) AS took_ms
  FROM v GROUP BY id)
SELECT lead_source, count(*) AS contacts, count(took_ms) AS enrolled, count(took_ms) / count(*) AS conversion_rate,
       median(took_ms) / 86400000 AS median_days
FROM c GROUP BY lead_source
