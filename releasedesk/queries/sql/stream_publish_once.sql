WITH polled AS (
    SELECT 'bank' AS publisher, event, release_date, fetched_at FROM bank_page_events
    UNION ALL SELECT 'survey', event, release_date, fetched_at FROM survey_page_events
    UNION ALL SELECT 'stats', event, release_date, fetched_at FROM stats_page_events
), due AS (
    SELECT DISTINCT publisher, release_date AS log_day, indicator
    FROM polled JOIN usable_entries USING (publisher, event)
    WHERE release_date = fetched_at::DATE
)
SELECT * FROM due ANTI JOIN publication_log USING (log_day, indicator)
