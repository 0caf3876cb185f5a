WITH years AS (
    SELECT series_code, unnest(generate_series(min(year(obs_date)), max(year(obs_date)))) AS year
    FROM current_points
    GROUP BY series_code
)
SELECT series_code, make_date(year, 12, 31) AS year_end, arg_max(obs_value, obs_date) AS year_level,
       max(obs_date) AS level_date
FROM years
LEFT JOIN (SELECT *, year(obs_date) AS year FROM current_points WHERE obs_value IS NOT NULL) USING (series_code, year)
GROUP BY series_code, year
