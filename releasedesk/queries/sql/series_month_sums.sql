WITH points AS (
    SELECT *, date_trunc('month', obs_date) AS month FROM current_points
), months AS (
    SELECT series_code, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM points
    GROUP BY series_code
)
SELECT series_code, last_day(month) AS month_end, snapped(total) AS month_total, value_count
FROM (
    SELECT series_code, month, coalesce(sum(obs_value), 0) AS total, count(obs_value) AS value_count
    FROM months LEFT JOIN points USING (series_code, month)
    GROUP BY ALL
)
