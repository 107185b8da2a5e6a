WITH cur AS (
  SELECT id, arg_max(record, (modified_ms, version_id)) AS record
  FROM contact_versions WHERE modified_ms IS NOT NULL GROUP BY id),
props AS (SELECT unnest(['email','firstname','lastname','phone','office','student_status','counsellor','country',
                         'lead_source','country_of_passport','interested_destination']) AS property),
vals AS (SELECT property, json_extract_string(record, '$.properties.' || property) AS value FROM cur, props)
SELECT property, count(*) AS contacts,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) <> '') AS filled,
       count(*) FILTER (WHERE value IS NULL) AS null_or_missing,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS blank,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value) <> '') / count(*) AS fill_rate
FROM vals GROUP BY property
