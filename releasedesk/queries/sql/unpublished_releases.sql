SELECT DISTINCT publisher, indicator, release_date, (DATE '2025-04-16' - release_date)::INT AS days_open,
       (SELECT max(log_day) FROM publication_log l WHERE l.indicator = r.indicator AND log_day < release_date)
           AS previous_log_day
FROM release_schedule r
WHERE release_date <= DATE '2025-04-16'
  AND NOT EXISTS (SELECT 1 FROM publication_log l WHERE l.indicator = r.indicator AND log_day = release_date)
