WITH b AS (
  SELECT make_timestamp(((modified_ms - 1704067200000) // 604800000 + 1) * CAST(604800000000 AS BIGINT) + 1704067200000000) AS clock
  FROM contact_versions WHERE modified_ms >= 1704067200000 AND modified_ms < 1711929600000)
SELECT strftime(clock, '%Y%m%d_%H%M%S') AS run_id, strftime(clock, 'raw/crmhub/year=%Y/month=%m/day=%d') AS folder,
       count(*) AS tagged_count, count(*) AS read_count, true AS intact
FROM b GROUP BY clock
