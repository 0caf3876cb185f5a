WITH frames AS (
    SELECT entry_id, last_date, max(obs_value) FILTER (recency = 1 AND is_first_label) AS last_value,
           count(obs_value) > 0 AS has_values
    FROM ranked_frames
    GROUP BY entry_id, last_date
), judged AS (
    SELECT entry_id, indicator, reference_date, last_date, frames.last_value,
           CASE
               WHEN indicator IN (SELECT indicator FROM logged_today) THEN 'already'
               WHEN has_values IS NOT TRUE THEN 'no_data'
               WHEN last_date IS DISTINCT FROM reference_date THEN 'stale'
               WHEN entry_id NOT IN (SELECT entry_id FROM entries_of_known_kinds) THEN 'error'
           END AS hold
    FROM release_schedule LEFT JOIN frames USING (entry_id)
    WHERE publisher = 'bank' AND due
)
SELECT * EXCLUDE (hold),
       coalesce(hold, if(entry_id = min(entry_id) OVER (PARTITION BY indicator, hold), 'published', 'already')) AS status
FROM judged
