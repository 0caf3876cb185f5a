WITH announced AS (
    SELECT 'bank' AS publisher, area, event, reference_date, fetched_at, release_date FROM bank_page_events
    UNION SELECT 'survey', area, event, reference_date, fetched_at, release_date FROM survey_page_events
    UNION SELECT 'stats', area, event, reference_date, fetched_at, release_date FROM stats_page_events
), marked AS (
    SELECT *, fetched_at = min(fetched_at) OVER listing AS at_first, fetched_at = max(fetched_at) OVER listing AS at_last
    FROM announced WHERE reference_date IS NOT NULL
    WINDOW listing AS (PARTITION BY publisher, area, event, reference_date)
), changed AS (
    SELECT publisher, area, event, reference_date, release_date, bool_or(at_first) AS gone,
           row_number() OVER (PARTITION BY publisher, area, event, reference_date, gone ORDER BY release_date) AS place
    FROM marked
    GROUP BY publisher, area, event, reference_date, release_date
    HAVING bool_or(at_first) != bool_or(at_last)
)
SELECT publisher, area, event, reference_date, was.release_date AS first_announced, now.release_date AS last_announced,
       (last_announced - first_announced)::INT AS moved_days
FROM changed was JOIN changed now USING (publisher, area, event, reference_date, place)
WHERE was.gone AND NOT now.gone
