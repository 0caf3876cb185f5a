WITH days AS (
    SELECT *, date_trunc('month', obs_date) AS month FROM ranked_frames WHERE chart_report = 'flow' AND is_first_label
), months AS (
    SELECT entry_id, max(obs_date) AS through_date,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)[-13:]) AS month
    FROM days
    GROUP BY entry_id
), totals AS (
    SELECT entry_id, month, through_date, coalesce(sum(obs_value), 0) AS total
    FROM months LEFT JOIN days USING (entry_id, month)
    GROUP BY ALL
)
SELECT entry_id, last_day(month) AS month_end, snapped(total) AS month_total,
       if(month_total < 0, 'firebrick', 'mediumblue') AS colour, through_date
FROM totals
