SELECT entry_id, label, last_date, obs_value AS amount,
       coalesce(if(obs_value > 0, '+R$', '-R$') || printf('%.2f', abs(obs_value)) || ' bi', 'N/A') AS amount_text
FROM ranked_frames
WHERE text_report IN ('fiscal', 'external') AND recency = 1
