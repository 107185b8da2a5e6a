WITH t AS (SELECT DISTINCT visible_at FROM contact_versions)
SELECT visible_at,
       strftime(timezone('UTC', visible_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(visible_at) % 1000000 <> 0
               THEN '.' || lpad(CAST(epoch_us(visible_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       || '+00:00' AS iso
FROM t
