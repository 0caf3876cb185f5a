-- The statuses of the daily publishers, where an earlier one's publication counts as logged for the later ones.
WITH alone AS (
    SELECT 1 AS turn, 'survey' AS publisher, indicator, status FROM survey_release_run
    UNION ALL SELECT 2, 'stats', indicator, status FROM stats_release_run
    UNION ALL SELECT 3, 'bank', indicator, status FROM bank_release_run
    UNION ALL SELECT 4, 'fuel', area || '/' || fuel, status FROM fuel_gap_run
    UNION ALL SELECT 5, 'vehicle', area || '/veiculos', status FROM vehicle_release_run
)
SELECT publisher, indicator,
       if(turn > min(turn) FILTER (status = 'published') OVER (PARTITION BY indicator), 'already', status) AS status
FROM alone
