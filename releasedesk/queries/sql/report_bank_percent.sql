SELECT entry_id, obs_date AS last_date, mom_pct, yoy_pct,
       if(mom_pct > 0, 'Alta', 'Queda') AS mom_direction, if(yoy_pct > 0, 'Alta', 'Queda') AS yoy_direction
FROM bank_percents
WHERE text_report = 'percent' AND recency = 1
