WITH RECURSIVE m AS (
  SELECT id, merged_into FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY occurred_ms DESC, event_id DESC) AS rn
    FROM contact_lifecycle WHERE kind = 'merged' AND merged_into <> id) WHERE rn = 1),
walk AS (
  SELECT id, merged_into AS at_id, 1 AS merges, [id] AS seen FROM m
  UNION ALL
  SELECT w.id, m.merged_into, w.merges + 1, list_append(w.seen, w.at_id)
  FROM walk w JOIN m ON m.id = w.at_id WHERE NOT list_contains(w.seen, w.at_id)),
ends AS (SELECT id, at_id, merges FROM walk WHERE at_id NOT IN (SELECT id FROM m))
SELECT v.version_id, v.id, CASE WHEN m.id IS NULL THEN v.id ELSE e.at_id END AS survivor_id,
       CASE WHEN m.id IS NULL THEN 0 ELSE e.merges END AS merges
FROM (SELECT DISTINCT version_id, id FROM contact_versions) v LEFT JOIN m USING (id) LEFT JOIN ends e USING (id)
