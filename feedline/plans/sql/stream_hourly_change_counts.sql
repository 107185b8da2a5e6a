SELECT make_timestamp((modified_ms // 3600000) * 3600000 * 1000) AS hour_start,
       count(DISTINCT version_id) AS versions, count(DISTINCT id) AS contacts
FROM contact_versions WHERE modified_ms IS NOT NULL GROUP BY 1
