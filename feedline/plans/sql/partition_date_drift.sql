WITH f AS (
  SELECT file_path,
         CASE WHEN regexp_matches(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/')
              THEN regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 1) || '-'
                   || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 2) || '-'
                   || regexp_extract(file_path, 'year=(\d{4})/month=(\d{2})/day=(\d{2})/', 3) END AS folder_date,
         CASE WHEN regexp_matches(file_path, '(^|/)contacts_([^/]*)\.json$')
              THEN substr(regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2), 1, 4) || '-'
                   || substr(regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2), 5, 2) || '-'
                   || substr(regexp_extract(file_path, '(^|/)contacts_([^/]*)\.json$', 2), 7, 2) END AS run_date,
         strftime(timezone('UTC', last_modified), '%Y-%m-%d') AS upload_date
  FROM landing_files)
SELECT * FROM f WHERE folder_date IS DISTINCT FROM run_date OR folder_date IS DISTINCT FROM upload_date
