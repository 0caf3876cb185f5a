SELECT day AS log_day, count(l.log_day) AS log_rows, count(DISTINCT indicator) AS indicators,
       count(*) FILTER (posted) AS posted_rows, count(l.log_day) = 0 AS created
FROM (SELECT unnest(generate_series(DATE '2025-04-01', DATE '2025-04-17', INTERVAL 1 DAY))::DATE AS day)
LEFT JOIN publication_log l ON l.log_day = day
GROUP BY day
