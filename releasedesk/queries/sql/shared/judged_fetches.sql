-- Every landed fetch with the reason why it cannot be read, if there is one.
WITH landed AS (
    SELECT kind AS feed, area AS document, page_id, fetched_at, body FROM site_pages
    UNION ALL SELECT 'stats_payloads', table_code, page_id, fetched_at, body FROM stats_payloads
    UNION ALL SELECT 'survey_pages', codes, page_id, fetched_at, body FROM survey_pages
    UNION ALL SELECT 'fuel_pages', concat_ws('/', area, gap_date), page_id, fetched_at, body FROM fuel_pages
    UNION ALL SELECT 'crime_payloads', concat_ws('/', area, group_type, group_no, ref_year), page_id, fetched_at, body
    FROM crime_payloads
), feeds(feed, element) AS (
    VALUES ('bank_calendar', NULL), ('stats_payloads', NULL), ('crime_payloads', NULL),
           ('survey_calendar', '<ul [^>]*[" ]calendario[" ]'),
           ('stats_calendar', '<ul [^>]*[" ]agenda--lista[" ]'),
           ('vehicle_home', '<h4[ >]'),
           ('vehicle_links', '<div [^>]*[" ]et_pb_tab_content[" ]'),
           ('fuel_listing', '<h5 [^>]*[" ]card-title[" ]'),
           ('survey_pages', '<table [^>]*id="xgdvConsulta_DXMainTable"'),
           ('fuel_pages', '<div [^>]*(page-content[^>"]* blog-content|blog-content[^>"]* page-content)[" ]')
)
SELECT feed, document, page_id, fetched_at,
       CASE
           WHEN body IS NULL THEN 'failed'
           WHEN body = '' THEN 'empty'
           WHEN element IS NULL AND NOT (json_valid(body) AND regexp_matches(body, '^\s*[\[{]')) THEN 'bad_json'
           WHEN NOT regexp_matches(body, element) THEN 'no_content'
       END AS reason
FROM landed JOIN feeds USING (feed)
