WITH r AS (
  SELECT strftime(make_timestamp(modified_ms * 1000), '%Y-%m') AS slice, version_id, id, modified_ms,
         row_number() OVER (PARTITION BY strftime(make_timestamp(modified_ms * 1000), '%Y-%m')
                            ORDER BY modified_ms, CAST(id AS BLOB), version_id) AS r
  FROM contact_versions WHERE modified_ms IS NOT NULL)
SELECT slice, CAST((r - 1) // 100 + 1 AS INTEGER) AS page_number, CAST((r - 1) % 100 AS INTEGER) AS pos,
       version_id, id, modified_ms
FROM r
