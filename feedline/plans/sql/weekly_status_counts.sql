WITH v AS (
  SELECT DISTINCT version_id, id, modified_ms,
         nullif(lower(trim(json_extract_string(record, '$.properties.office'), E' \t\n\r')), '') AS office,
         nullif(lower(trim(json_extract_string(record, '$.properties.student_status'), E' \t\n\r')), '') AS student_status
  FROM contact_versions WHERE modified_ms IS NOT NULL),
w AS (SELECT DATE '2024-01-08' + CAST(7 * k AS INTEGER) AS week_end FROM range(13) t(k)),
s AS (SELECT w.week_end, v.*, row_number() OVER (PARTITION BY w.week_end, id ORDER BY modified_ms DESC, version_id DESC) AS rn
      FROM w JOIN v ON v.modified_ms < epoch_ms(CAST(w.week_end AS TIMESTAMP)))
SELECT week_end, office, student_status, count(*) AS contacts FROM s WHERE rn = 1 GROUP BY ALL
