WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM publication_log l WHERE l.indicator = r.indicator AND log_day = release_date
    ) AS is_logged
    FROM release_schedule r
)
SELECT publisher, release_date, count(*) AS scheduled, count(DISTINCT indicator) AS indicators,
       count(*) FILTER (is_logged) AS logged, count(*) FILTER (NOT is_logged) AS pending,
       bool_and(is_logged) AS all_logged
FROM marked
GROUP BY publisher, release_date
