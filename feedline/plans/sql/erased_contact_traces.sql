WITH erased AS (SELECT id, min(occurred_ms) AS erased_ms FROM contact_lifecycle WHERE kind = 'erased' GROUP BY id),
texts AS (
  SELECT 'search_pages' AS store, body AS text, '$.results' AS member, fetched_at AS seen_at FROM (SELECT DISTINCT * FROM search_pages)
  UNION ALL SELECT 'transport_log', body, '$.results', sent_at FROM (SELECT DISTINCT * FROM transport_log)
  UNION ALL SELECT 'landing_files', content, '$.records', last_modified FROM landing_files),
parsed AS (SELECT store, seen_at, member, CASE WHEN json_valid(text) THEN text END AS body FROM texts),
valid AS (SELECT store, seen_at, CASE WHEN json_type(body, member) = 'ARRAY' THEN json_extract(body, member) END AS elements
          FROM parsed),
found AS (
  SELECT 'contact_versions' AS store, id, visible_at AS seen_at FROM (SELECT DISTINCT * FROM contact_versions)
  UNION ALL SELECT store, unnest(list_distinct(json_extract_string(elements, '$[*].id'))), seen_at FROM valid WHERE elements IS NOT NULL)
SELECT store, id, count(*) AS entries, max(seen_at) AS last_seen, epoch_us(max(seen_at)) > any_value(erased_ms) * 1000 AS returned
FROM found JOIN erased USING (id) GROUP BY store, id
UNION ALL
SELECT store, NULL, count(*), max(seen_at), NULL FROM texts WHERE text IS NOT NULL AND NOT json_valid(text) GROUP BY store
