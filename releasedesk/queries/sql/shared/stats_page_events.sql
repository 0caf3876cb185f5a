-- The events of every fetch of a statistics calendar.
WITH lists AS (
    SELECT *, regexp_extract(body, '(?s)<ul [^>]*[" ]agenda--lista[" ][^>]*>(.*?)</ul>', 1) AS list
    FROM site_pages WHERE kind = 'stats_calendar'
), items AS (
    SELECT page_id, area, fetched_at,
        unnest(regexp_extract_all(list, '(?s)<div [^>]*[" ]agenda--lista__evento[" ][^>]*>(.*?)</div>', 1)) AS title,
        unnest(regexp_extract_all(list, '(?s)<div [^>]*[" ]agenda--lista__data[" ][^>]*>(.*?)</div>', 1)) AS day,
        unnest(regexp_extract_all(list, '(?s)<p [^>]*[" ]metadados--agenda[" ][^>]*>(.*?)</p>', 1)) AS period
    FROM lists
), texts AS (
    SELECT * REPLACE (coalesce(html_text(title), '') AS title, html_text(day) AS day, html_text(period) AS period)
    FROM items WHERE title IS NOT NULL
)
SELECT page_id, area, fetched_at,
       trim(split_part(title, 'Período de referência', 1)) AS event,
       day_first(day) AS release_date,
       try_strptime(regexp_extract(period, ': ([0-9]{1,2}/[0-9]{4})', 1), '%m/%Y')::DATE AS reference_date
FROM texts
WHERE release_date IS NOT NULL AND reference_date IS NOT NULL
