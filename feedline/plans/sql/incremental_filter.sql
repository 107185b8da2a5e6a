SELECT version_id, id, modified_ms FROM contact_versions WHERE modified_ms >= 1707955200000
