SELECT version_id, any_value(id) AS id, any_value(modified_ms) AS modified_ms, any_value(visible_at) AS visible_at,
       count(*) AS copies
FROM contact_versions GROUP BY version_id
