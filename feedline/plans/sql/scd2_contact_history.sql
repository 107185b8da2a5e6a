WITH v AS (SELECT DISTINCT version_id, id, modified_ms FROM contact_versions WHERE modified_ms IS NOT NULL)
SELECT id, version_id, modified_ms AS valid_from_ms,
       lead(modified_ms) OVER w AS valid_to_ms,
       lead(modified_ms) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY id) AS is_current,
       CAST(row_number() OVER w AS INTEGER) AS seq
FROM v WINDOW w AS (PARTITION BY id ORDER BY modified_ms, version_id)
