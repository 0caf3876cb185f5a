SELECT * FROM publication_log
UNION ALL
SELECT DISTINCT release_date, publisher, indicator, true
FROM release_schedule ANTI JOIN logged_today USING (indicator)
WHERE due
