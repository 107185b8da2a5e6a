SELECT version_id, id, modified_ms, true AS record_intact, CAST(0 AS BIGINT) AS batch_id FROM contact_versions
