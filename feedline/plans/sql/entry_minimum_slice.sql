SELECT '2024' AS year, '01' AS month, '31' AS day, '20240131_000000' AS run_id, id, modified_ms,
       json_extract_string(record, '$.properties.email') AS email,
       json_extract_string(record, '$.properties.firstname') AS firstname,
       json_extract_string(record, '$.properties.lastname') AS lastname,
       json_extract_string(record, '$.properties.phone') AS phone,
       json_extract_string(record, '$.properties.office') AS office,
       json_extract_string(record, '$.properties.student_status') AS student_status,
       json_extract_string(record, '$.properties.counsellor') AS counsellor,
       json_extract_string(record, '$.properties.country') AS country,
       json_extract_string(record, '$.properties.lead_source') AS lead_source,
       json_extract_string(record, '$.properties.country_of_passport') AS country_of_passport,
       json_extract_string(record, '$.properties.interested_destination') AS interested_destination
FROM contact_versions
WHERE modified_ms >= 1705276800000
