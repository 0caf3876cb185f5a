WITH levels AS (
    SELECT entry_id, obs_date, max(obs_value) FILTER (label = 'MoM') AS monthly,
           max(obs_value) FILTER (label = 'YoY') AS annual
    FROM indicator_frames JOIN bank_catalog USING (entry_id)
    WHERE is_raw
    GROUP BY ALL
), summed AS (
    SELECT *, if(count(annual) OVER twelve = 12, sum(annual) OVER twelve, NULL) AS total, snapped(total) AS sum_12
    FROM levels
    WINDOW twelve AS (PARTITION BY entry_id ORDER BY obs_date ROWS 11 PRECEDING)
), changes AS (
    SELECT *, 100 * (monthly / nullif(lag(monthly) OVER by_date, 0) - 1) AS mom,
           100 * (sum_12 / nullif(lag(sum_12, 12) OVER by_date, 0) - 1) AS yoy
    FROM summed
    WINDOW by_date AS (PARTITION BY entry_id ORDER BY obs_date)
)
SELECT entry_id, obs_date, snapped(mom) AS mom_pct, snapped(yoy) AS yoy_pct FROM changes
