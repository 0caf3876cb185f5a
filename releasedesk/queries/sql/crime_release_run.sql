WITH latest AS (
    SELECT * FROM crime_state_capital_series QUALIFY obs_date = max(obs_date) OVER (PARTITION BY area)
)
SELECT area, obs_date AS last_date, state_cases, capital_cases,
       CASE
           WHEN area || '/roubos' IN (
               SELECT indicator FROM publication_log WHERE date_trunc('month', log_day) = DATE '2025-04-01'
           ) THEN 'already'
           WHEN obs_date IS NULL THEN 'no_data'
           WHEN obs_date != DATE '2025-03-01' THEN 'stale'
           ELSE 'published'
       END AS status
FROM (SELECT DISTINCT area FROM crime_payloads) LEFT JOIN latest USING (area)
