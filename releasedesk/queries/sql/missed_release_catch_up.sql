WITH latest AS (
    SELECT * FROM release_schedule WHERE release_date <= DATE '2025-04-16'
    QUALIFY release_date = max(release_date) OVER (PARTITION BY publisher, entry_id)
), missed AS (
    SELECT *, list_position(['survey', 'stats', 'bank'], publisher) AS turn FROM latest
    WHERE release_date < DATE '2025-04-16' AND NOT EXISTS (
        SELECT 1 FROM publication_log logged
        WHERE logged.indicator = latest.indicator AND log_day BETWEEN release_date AND DATE '2025-04-16'
    )
), loaded AS (
    SELECT 'bank' AS publisher, entry_id, last_date, count(obs_value) > 0 AS has_values,
           entry_id IN (SELECT entry_id FROM entries_of_known_kinds) AS is_reportable
    FROM ranked_frames GROUP BY entry_id, last_date
    UNION ALL SELECT 'survey', entry_id, last_date, true, true FROM report_survey_confidence WHERE label_pos = 1
    UNION ALL SELECT 'stats', entry_id, last_date, true, monthly_pct + annual_pct IS NOT NULL FROM report_stats_percent
), judged AS (
    SELECT *, CASE
        WHEN has_values IS NOT TRUE THEN 'no_data'
        WHEN last_date IS DISTINCT FROM reference_date THEN 'stale'
        WHEN NOT is_reportable THEN 'error'
    END AS hold
    FROM missed LEFT JOIN loaded USING (publisher, entry_id)
)
SELECT publisher, entry_id, indicator, release_date, reference_date,
       (DATE '2025-04-16' - release_date)::INT AS days_late, last_date,
       CASE
           WHEN turn > min(turn) FILTER (hold IS NULL) OVER (PARTITION BY indicator) THEN 'already'
           WHEN hold IS NOT NULL THEN hold
           WHEN entry_id > min(entry_id) OVER (PARTITION BY publisher, indicator, hold) THEN 'already'
           ELSE 'published'
       END AS status
FROM judged
