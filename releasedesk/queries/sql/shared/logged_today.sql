SELECT DISTINCT indicator FROM publication_log WHERE log_day = DATE '2025-04-16' AND indicator IS NOT NULL
