SELECT entry_id, obs_date, strftime(obs_date, '%b/%y') AS month_label, obs_value AS bar_value,
       if(abs(obs_value) < 0.01, 0, obs_value) AS shown_value, if(obs_value < 0, 'firebrick', 'mediumblue') AS colour
FROM ranked_frames
WHERE chart_report = 'signed' AND label = 'MoM' AND recency <= 24
