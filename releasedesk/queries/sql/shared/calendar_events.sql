SELECT 'bank' AS publisher, event, release_date, reference_date FROM bank_calendar_events
UNION ALL SELECT 'bank', event, release_date, reference_date FROM bank_derived_flow_events
UNION ALL SELECT 'survey', event, release_date, reference_date FROM survey_calendar_events
UNION ALL SELECT 'stats', event, release_date, reference_date FROM stats_calendar_events
