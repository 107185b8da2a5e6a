WITH per_id AS (SELECT id, count(DISTINCT version_id) AS versions FROM contact_versions GROUP BY id),
     ranked AS (SELECT row_number() OVER (ORDER BY versions DESC, CAST(id AS BLOB)) AS rank, id, versions FROM per_id)
SELECT CAST(rank AS INTEGER) AS rank, id, versions,
       versions / (SELECT count(DISTINCT version_id) FROM contact_versions) AS share
FROM ranked WHERE rank <= 20
