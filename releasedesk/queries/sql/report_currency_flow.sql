WITH sums AS (
    SELECT entry_id, last_date,
           coalesce(sum(obs_value) FILTER (date_diff('month', obs_date, last_date) = 0), 0) AS month_sum,
           coalesce(sum(obs_value) FILTER (date_diff('month', obs_date, last_date) < 12), 0) AS year_sum
    FROM ranked_frames
    WHERE text_report = 'flow' AND is_first_label
    GROUP BY entry_id, last_date
)
SELECT entry_id, last_date, snapped(month_sum) AS month_total, snapped(year_sum) AS total_12,
       if(month_total > 0, 'entrada', 'saída') AS month_direction, if(total_12 > 0, 'entrada', 'saída') AS direction_12
FROM sums
