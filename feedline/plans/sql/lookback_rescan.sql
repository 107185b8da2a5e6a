WITH clocks AS (SELECT epoch_ms(c) AS c_ms,
                       coalesce(lag(epoch_ms(c)) OVER (ORDER BY c) - 21600000, 1704067200000) AS lo_ms
                FROM unnest(generate_series(TIMESTAMP '2024-01-02', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)) AS t(c)),
v AS (SELECT DISTINCT version_id, modified_ms, visible_at FROM contact_versions
      WHERE modified_ms IS NOT NULL AND modified_ms < 1711929600000),
r AS (SELECT v.version_id, count(clocks.c_ms) AS reads FROM v LEFT JOIN clocks
      ON epoch_us(v.visible_at) < clocks.c_ms * 1000 AND v.modified_ms >= clocks.lo_ms AND v.modified_ms < clocks.c_ms
      GROUP BY v.version_id)
SELECT version_id, CAST(reads AS INTEGER) AS reads, reads > 0 AS caught FROM r
