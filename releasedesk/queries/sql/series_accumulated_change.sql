WITH summed AS (
    SELECT *, if(count(obs_value) OVER twelve = 12, sum(obs_value) OVER twelve, NULL) AS total, snapped(total) AS sum_12
    FROM current_points
    WINDOW twelve AS (PARTITION BY series_code ORDER BY obs_date ROWS 11 PRECEDING)
), changes AS (
    SELECT *, 100 * (sum_12 / nullif(lag(sum_12, 12) OVER (PARTITION BY series_code ORDER BY obs_date), 0) - 1) AS change
    FROM summed
)
SELECT series_code, obs_date, sum_12, snapped(change) AS accumulated_pct FROM changes
