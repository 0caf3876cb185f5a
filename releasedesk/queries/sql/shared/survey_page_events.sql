-- The events of every fetch of a survey calendar.
WITH lists AS (
    SELECT *, regexp_extract(body, '(?s)<ul [^>]*class="(?:[^"]* )?calendario(?: [^"]*)?"[^>]*>(.*?)</ul>', 1) AS list
    FROM site_pages WHERE kind = 'survey_calendar'
), items AS (
    SELECT page_id, area, fetched_at,
        unnest(regexp_extract_all(list, '(?s)<div [^>]*[" ]views-field-title[" ][^>]*>(.*?)</div>', 1)) AS title,
        unnest(regexp_extract_all(list, '(?s)<div [^>]*-field-divulgacao-data[" ][^>]*>(.*?)</div>', 1)) AS day,
        unnest(regexp_extract_all(list, '(?s)<div [^>]*-field-divulgacao-horario[" ][^>]*>(.*?)</div>', 1)) AS hour
    FROM lists
), texts AS (
    SELECT * REPLACE (coalesce(html_text(title), '') AS title, html_text(day) AS day,
                      coalesce(html_text(hour), '') AS hour)
    FROM items WHERE title IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
)
SELECT page_id, area, fetched_at,
       trim(regexp_replace(title, '\pL+/[0-9]{4}', '', 'g'), ' -') AS event,
       day_first(day) AS release_date,
       make_date(regexp_extract(title, '\pL+/([0-9]{4})', 1)::INT, month_no, 1) AS reference_date,
       hour AS release_hour
FROM texts JOIN month_names ON month_name = regexp_extract(title, '(\pL+)/[0-9]{4}', 1)
WHERE release_date IS NOT NULL
