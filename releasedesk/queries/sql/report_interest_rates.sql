SELECT entry_id, label, last_date, max(obs_value) FILTER (recency = 1) AS rate,
       100 * (rate - max(obs_value) FILTER (recency = 2)) AS mom_bps,
       100 * (rate - max(obs_value) FILTER (recency = 13)) AS yoy_bps,
       CASE sign(mom_bps) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS mom_trend,
       CASE sign(yoy_bps) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END AS yoy_trend
FROM ranked_frames
WHERE text_report = 'rates'
GROUP BY entry_id, label, last_date
