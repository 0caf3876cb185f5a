SELECT feed, page_id, fetched_at, reason FROM judged_fetches WHERE reason IS NOT NULL
