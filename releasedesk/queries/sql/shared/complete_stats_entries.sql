SELECT *
FROM stats_catalog
WHERE event != '' AND table_code != '' AND variable_codes != ''
  AND request_path != '' AND indicator != '' AND subtitle != ''
