SELECT p.series_code, p.obs_date, p.obs_value, earlier.obs_value AS year_ago_value,
       100 * (p.obs_value / nullif(earlier.obs_value, 0) - 1) AS change_pct
FROM current_points p
LEFT JOIN current_points earlier
    ON earlier.series_code = p.series_code AND earlier.obs_date = (p.obs_date - INTERVAL 1 YEAR)::DATE
