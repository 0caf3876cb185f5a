WITH listed AS (
    SELECT publisher, event, count(DISTINCT release_date) AS occurrences FROM calendar_events GROUP BY ALL
), catalogued AS (
    SELECT publisher, event, count(*) AS occurrences
    FROM (
        SELECT 'bank' AS publisher, event FROM bank_catalog
        UNION ALL SELECT 'survey', event FROM survey_catalog
        UNION ALL SELECT 'stats', event FROM stats_catalog
    )
    WHERE event IS NOT NULL
    GROUP BY ALL
)
SELECT publisher, event, 'calendar_only' AS side, occurrences FROM listed ANTI JOIN catalogued USING (publisher, event)
UNION ALL
SELECT publisher, event, 'catalog_only', occurrences FROM catalogued ANTI JOIN listed USING (publisher, event)
