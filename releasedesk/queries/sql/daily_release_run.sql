SELECT publisher, count(status) AS total,
       count(*) FILTER (status = 'published') AS published, count(*) FILTER (status = 'already') AS already,
       count(*) FILTER (status = 'no_data') AS no_data, count(*) FILTER (status = 'stale') AS stale,
       count(*) FILTER (status = 'error') AS errors, count(*) FILTER (status = 'not_due') AS not_due
FROM (SELECT unnest(['survey', 'stats', 'bank', 'fuel', 'vehicle']) AS publisher)
LEFT JOIN shared_log_outcomes USING (publisher)
GROUP BY publisher
