SELECT * EXCLUDE (page_id, fetched_at)
FROM bulletin_fetches
QUALIFY row_number() OVER (PARTITION BY area, gap_date ORDER BY fetched_at DESC, page_id DESC) = 1
