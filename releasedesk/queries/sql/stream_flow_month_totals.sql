SELECT series_code, month_end, snapped(total) AS month_total, through_date
FROM (
    SELECT series_code, last_day(obs_date) AS month_end, coalesce(sum(obs_value), 0) AS total,
           max(obs_date) AS through_date
    FROM current_points
    WHERE series_code IN (SELECT unnest(series_ids) FROM bank_catalog WHERE text_report = 'flow')
    GROUP BY series_code, month_end
)
