SELECT row_number() OVER (ORDER BY modified_ms, CAST(id AS BLOB), version_id) AS rank, version_id, id, modified_ms
FROM contact_versions WHERE modified_ms IS NOT NULL
