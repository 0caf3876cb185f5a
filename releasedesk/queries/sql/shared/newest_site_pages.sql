SELECT *
FROM site_pages
WHERE body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, area ORDER BY fetched_at DESC, page_id DESC) = 1
