SELECT feed, document, fetched_at, page_id, reason,
       max(CASE WHEN reason IS NULL THEN fetched_at END) OVER same_document AS last_good_at,
       count(*) OVER same_document AS fetches,
       count(reason) OVER same_document AS bad_fetches
FROM judged_fetches
WINDOW same_document AS (PARTITION BY feed, document)
QUALIFY row_number() OVER (PARTITION BY feed, document ORDER BY fetched_at DESC, page_id DESC) = 1
    AND reason IS NOT NULL
