WITH f AS (SELECT *, json_valid(content) AND json_type(content) = 'OBJECT' AND json_type(content, '$.records') = 'ARRAY' AS valid
           FROM landing_files),
m AS (SELECT file_path,
             CASE WHEN object_metadata IS NOT NULL THEN object_metadata['source']
                  WHEN valid THEN json_extract_string(content, '$.metadata.source') END AS source,
             CASE WHEN object_metadata IS NOT NULL THEN object_metadata['run_id']
                  WHEN valid THEN json_extract_string(content, '$.metadata.run_id') END AS run_id,
             CASE WHEN object_metadata IS NOT NULL THEN TRY_CAST(object_metadata['record_count'] AS BIGINT)
                  WHEN valid THEN TRY_CAST(coalesce(json_extract_string(content, '$.metadata.record_count'),
                                                    json_extract_string(content, '$.metadata.records_count')) AS BIGINT) END AS record_count,
             CASE WHEN valid THEN CAST(json_array_length(content, '$.records') AS BIGINT) END AS parsed_records
      FROM f)
SELECT *, coalesce(record_count = parsed_records, false) AS consistent FROM m
