SELECT version_id, CASE WHEN json_valid(any_value(record)) THEN any_value(record) END AS json
FROM contact_versions GROUP BY version_id
