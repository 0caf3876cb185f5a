SELECT series_code, obs_date, obs_value,
       100 * (obs_value / nullif(lag(obs_value) OVER by_date, 0) - 1) AS change_1_pct,
       100 * (obs_value / nullif(lag(obs_value, 12) OVER by_date, 0) - 1) AS change_12_pct
FROM current_points
WINDOW by_date AS (PARTITION BY series_code ORDER BY obs_date)
