SELECT publisher, entry_id, release_date, indicator, max(reference_date) AS reference_date,
       release_date = DATE '2025-04-16' AS due
FROM usable_entries JOIN calendar_events USING (publisher, event)
GROUP BY publisher, entry_id, release_date, indicator
