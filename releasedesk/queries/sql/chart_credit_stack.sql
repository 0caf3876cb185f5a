SELECT entry_id, obs_date, strftime(obs_date, '%b/%y') AS month_label,
       max(obs_value) FILTER (label = if(chart_report = 'borrowers', 'Pessoa Física', 'Livre')) AS lower_value,
       max(obs_value) FILTER (label = if(chart_report = 'borrowers', 'Pessoa Jurídica', 'Direcionado')) AS upper_value,
       max(obs_value) FILTER (label = 'Total') AS total,
       lower_value / 2 AS lower_label_y, lower_value + upper_value / 2 AS upper_label_y
FROM ranked_frames
WHERE chart_report IN ('borrowers', 'funding') AND recency <= 13
GROUP BY entry_id, obs_date
