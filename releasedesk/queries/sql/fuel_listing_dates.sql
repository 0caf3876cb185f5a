WITH titles AS (
    SELECT area, html_text(heading) AS title, string_split(title, ' - ')[-1] AS ending
    FROM (
        SELECT area, regexp_extract_all(body, '(?s)<h5 [^>]*[" ]card-title[" ][^>]*>(.*?)</h5>', 1)[1] AS heading
        FROM newest_site_pages
        WHERE kind = 'fuel_listing'
    )
)
SELECT area, title, day_first(ending) AS listed_date, listed_date IS NOT DISTINCT FROM DATE '2025-04-16' AS is_today
FROM titles
