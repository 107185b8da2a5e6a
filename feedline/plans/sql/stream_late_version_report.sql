WITH v AS (SELECT DISTINCT version_id, id, modified_ms, visible_at FROM contact_versions WHERE modified_ms IS NOT NULL),
g AS (SELECT visible_at, max(modified_ms) AS gm FROM v GROUP BY visible_at),
p AS (SELECT visible_at, max(gm) OVER (ORDER BY visible_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM g)
SELECT v.version_id, v.id, v.modified_ms, v.visible_at, p.mark - v.modified_ms AS behind_ms
FROM v JOIN p USING (visible_at) WHERE v.modified_ms < p.mark
