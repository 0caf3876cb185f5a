SELECT 'bank' AS publisher, entry_id, event, indicator FROM bank_catalog WHERE indicator IS NOT NULL
UNION ALL SELECT 'survey', entry_id, event, event FROM complete_survey_entries
UNION ALL SELECT 'stats', entry_id, event, indicator FROM complete_stats_entries
