SELECT '2024' AS year, '04' AS month, '02' AS day, '20240402_000000' AS run_id, version_id, id, modified_ms,
       true AS record_intact
FROM contact_versions WHERE modified_ms >= 1706745600000 AND modified_ms < 1707955200000
