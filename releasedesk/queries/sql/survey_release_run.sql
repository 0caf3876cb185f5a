WITH judged AS (
    SELECT entry_id, indicator, reference_date, last_date, mom_pct, yoy_pct,
           CASE
               WHEN indicator IN (SELECT indicator FROM logged_today) THEN 'already'
               WHEN last_date IS NULL THEN 'no_data'
               WHEN last_date != reference_date THEN 'stale'
           END AS hold
    FROM release_schedule LEFT JOIN (SELECT * FROM report_survey_confidence WHERE label_pos = 1) USING (entry_id)
    WHERE publisher = 'survey' AND due
)
SELECT * EXCLUDE (hold),
       coalesce(hold, if(entry_id = min(entry_id) OVER (PARTITION BY indicator, hold), 'published', 'already')) AS status
FROM judged
