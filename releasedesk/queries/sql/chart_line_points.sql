SELECT 'bank' AS publisher, entry_id, label_pos, obs_date, label, obs_value,
       if(recency = 1, printf('%.2f', obs_value + 0) || '%', NULL) AS end_label
FROM ranked_frames
WHERE chart_report = 'lines' AND recency <= 61
UNION ALL
SELECT 'survey', entry_id, label_pos, obs_date, label, obs_value, if(recency = 1, printf('%.2f', obs_value + 0), NULL)
FROM (SELECT *, dense_rank() OVER (PARTITION BY entry_id ORDER BY obs_date DESC) AS recency FROM survey_table_series)
WHERE recency <= 60
