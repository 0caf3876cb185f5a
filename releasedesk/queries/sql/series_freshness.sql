SELECT series_code, min(obs_date) AS first_date, max(obs_date) AS last_date,
       last(obs_value ORDER BY obs_date) AS last_value, count(*) AS point_count, count(obs_value) AS value_count,
       date_diff('month', last_date, DATE '2025-03-01')::INT AS months_behind,
       CASE
           WHEN value_count = 0 THEN 'no_data'
           WHEN months_behind = 0 THEN 'fresh'
           WHEN months_behind > 0 THEN 'stale'
           ELSE 'ahead'
       END AS status
FROM current_points
GROUP BY series_code
