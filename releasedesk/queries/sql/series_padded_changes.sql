SELECT *, 100 * (filled_value / nullif(lag(filled_value) OVER by_date, 0) - 1) AS change_1_pct,
       100 * (filled_value / nullif(lag(filled_value, 12) OVER by_date, 0) - 1) AS change_12_pct
FROM (
    SELECT series_code, obs_date,
           last_value(obs_value IGNORE NULLS) OVER (PARTITION BY series_code ORDER BY obs_date) AS filled_value
    FROM current_points
)
WINDOW by_date AS (PARTITION BY series_code ORDER BY obs_date)
