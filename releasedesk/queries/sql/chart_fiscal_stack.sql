WITH panels AS (
    SELECT entry_id, obs_date, label[1:3] AS panel, list(obs_value ORDER BY label_pos) AS v
    FROM ranked_frames
    WHERE chart_report = 'stack' AND recency <= 13 AND label[1:4] IN ('MoM_', 'YoY_')
    GROUP BY ALL
)
SELECT entry_id, obs_date, panel, strftime(obs_date, '%b/%y') AS month_label,
       v[1] AS primary_value, v[2] AS interest_value, if(v[1] > 0, 0, v[1]) AS interest_base,
       if(abs(v[1]) > 10, v[1], 0) AS primary_label_y, if(abs(v[2]) > 10, interest_base + v[2], 0) AS interest_label_y
FROM panels
