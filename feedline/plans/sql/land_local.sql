SELECT '20240208_000000' AS run_id, 'contacts' AS object, '2024-02-08T00:00:00+00:00' AS extracted_at,
       CASE WHEN json_type(record, '$.id') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(record, '$.id') END AS id,
       record
FROM contact_versions WHERE modified_ms >= 1706745600000 AND modified_ms < 1707350400000
