SELECT series_code, obs_date, obs_value,
       (row_number() OVER (PARTITION BY series_code ORDER BY obs_date DESC))::INT AS recency,
       strftime(obs_date, '%b/%y') AS month_label
FROM current_points
QUALIFY recency <= 13
