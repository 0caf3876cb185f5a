SELECT indicator, count(*) AS log_rows, 0::BIGINT AS report_rows
FROM publication_log
WHERE log_day = DATE '2025-04-16' AND indicator IS NOT NULL
GROUP BY indicator
UNION ALL
SELECT indicator, 1, 1 FROM shared_log_outcomes WHERE status = 'published'
