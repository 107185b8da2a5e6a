WITH v AS (SELECT version_id, any_value(id) AS id, any_value(record) AS record FROM contact_versions GROUP BY version_id),
o AS (SELECT * FROM v WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
m AS (SELECT 'member' AS level, version_id, id, record, unnest(json_keys(record)) AS name FROM o),
p AS (SELECT 'property' AS level, version_id, id, record, unnest(json_keys(record, '$.properties')) AS name
      FROM o WHERE json_type(record, '$.properties') = 'OBJECT'),
x AS (SELECT level, name, version_id, id,
             length(CAST(json_extract(record, '$."' || name || '"') AS VARCHAR)) AS chars FROM m
      WHERE name NOT IN ('id', 'properties', 'createdAt', 'updatedAt', 'archived')
      UNION ALL
      SELECT level, name, version_id, id,
             length(CAST(json_extract(record, '$.properties."' || name || '"') AS VARCHAR)) FROM p
      WHERE name NOT IN ('email', 'firstname', 'lastname', 'phone', 'office', 'student_status', 'counsellor', 'country',
                         'lead_source', 'country_of_passport', 'interested_destination', 'createdate', 'object_id',
                         'lastmodifieddate'))
SELECT level, name, count(DISTINCT version_id) AS versions, count(DISTINCT id) AS contacts, max(chars) AS max_chars
FROM x GROUP BY level, name
