WITH v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified_ms DESC, version_id DESC) AS rn
           FROM contact_versions WHERE modified_ms IS NOT NULL),
a AS (SELECT id, kind, row_number() OVER (PARTITION BY id ORDER BY occurred_ms DESC, event_id DESC) AS rn
      FROM contact_lifecycle WHERE kind IN ('archived', 'restored'))
SELECT id, version_id, modified_ms, json_extract_string(record, '$.properties.email') AS email
FROM v WHERE rn = 1 AND id NOT IN (SELECT id FROM contact_lifecycle WHERE kind IN ('erased', 'merged'))
         AND id NOT IN (SELECT id FROM a WHERE rn = 1 AND kind = 'archived')
