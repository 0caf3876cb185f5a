WITH judged AS (
    SELECT entry_id, indicator, reference_date, last_date, monthly_pct, annual_pct,
           CASE
               WHEN indicator IN (SELECT indicator FROM logged_today) THEN 'already'
               WHEN last_date IS NULL THEN 'no_data'
               WHEN last_date != reference_date THEN 'stale'
               WHEN monthly_pct IS NULL OR annual_pct IS NULL THEN 'error'
           END AS hold
    FROM release_schedule LEFT JOIN report_stats_percent USING (entry_id)
    WHERE publisher = 'stats' AND due
)
SELECT * EXCLUDE (hold),
       coalesce(hold, if(entry_id = min(entry_id) OVER (PARTITION BY indicator, hold), 'published', 'already')) AS status
FROM judged
