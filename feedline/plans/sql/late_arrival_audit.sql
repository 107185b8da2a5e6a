WITH clocks AS (SELECT epoch_ms(c) AS c_ms, lag(epoch_ms(c)) OVER (ORDER BY c) AS p_ms
                FROM unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)) AS t(c)),
v AS (SELECT DISTINCT version_id, id, modified_ms, visible_at FROM contact_versions
      WHERE modified_ms IS NOT NULL AND modified_ms < 1711929600000),
read AS (SELECT DISTINCT v.version_id FROM v JOIN clocks
         ON epoch_us(v.visible_at) < clocks.c_ms * 1000
        AND v.modified_ms < clocks.c_ms AND (clocks.p_ms IS NULL OR v.modified_ms >= clocks.p_ms))
SELECT version_id, id, modified_ms, visible_at, epoch_us(visible_at) // 1000 - modified_ms AS lag_ms
FROM v WHERE version_id NOT IN (SELECT version_id FROM read)
