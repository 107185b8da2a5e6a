WITH r AS (SELECT request_id, last_extracted_at AS t, after, coalesce(page_size, 100) AS lim FROM scan_requests),
w AS (SELECT *, t IS NOT NULL AND t <> '' AS has_wm, (CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           AND try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
           AND coalesce(TRY_CAST(regexp_extract(t, '([+-])(\d{2}):(\d{2})$', 3) AS INTEGER), 0) <= 59
      THEN epoch_ms(try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           + CASE WHEN regexp_extract(t, '\.(\d{1,6})', 1) = '' THEN 0
                  ELSE CAST(substr(rpad(regexp_extract(t, '\.(\d{1,6})', 1), 3, '0'), 1, 3) AS BIGINT) END
           - CASE WHEN regexp_extract(t, '([+-])(\d{2}):(\d{2})$', 1) = '' THEN 0
                  ELSE (CASE WHEN regexp_extract(t, '([+-])(\d{2}):(\d{2})$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(t, '([+-])(\d{2}):(\d{2})$', 2) AS BIGINT) * 3600000
                          + CAST(regexp_extract(t, '([+-])(\d{2}):(\d{2})$', 3) AS BIGINT) * 60000) END
 END) AS wm, after IS NOT NULL AND after <> '' AS has_after FROM r),
b AS (SELECT request_id, has_wm AND wm IS NULL AS bad,
             json_object('properties', ['email', 'firstname', 'lastname', 'phone', 'office', 'student_status', 'counsellor',
                                        'country', 'lead_source', 'country_of_passport', 'interested_destination'],
                         'limit', CAST(lim AS INTEGER),
                         'sorts', [json_object('propertyName', 'lastmodifieddate', 'direction', 'ASCENDING')]) AS base,
             json_object('filterGroups', [json_object('filters', [json_object('propertyName', 'lastmodifieddate',
                                                                              'operator', 'GTE', 'value', CAST(wm AS VARCHAR))])]) AS fg,
             json_object('after', after) AS af, has_wm, has_after
      FROM w)
SELECT request_id,
       CASE WHEN bad THEN NULL
            ELSE CAST(json_merge_patch(json_merge_patch(base, CASE WHEN has_wm THEN fg ELSE '{}' END),
                                       CASE WHEN has_after THEN af ELSE '{}' END) AS VARCHAR) END AS body,
       CASE WHEN bad THEN 'bad_watermark' END AS error
FROM b
