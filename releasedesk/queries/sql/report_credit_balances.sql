WITH totals AS (
    SELECT entry_id, obs_value AS total FROM ranked_frames WHERE label = 'Total' AND recency = 1
)
SELECT entry_id, label, last_date, max(obs_value) FILTER (recency = 1) AS balance, total,
       100 * (balance / nullif(max(obs_value) FILTER (recency = 2), 0) - 1) AS mom_pct,
       100 * (balance / nullif(max(obs_value) FILTER (recency = 13), 0) - 1) AS yoy_pct,
       if(mom_pct > 0, 'Alta', 'Baixa') AS mom_direction, if(yoy_pct > 0, 'Alta', 'Baixa') AS yoy_direction
FROM ranked_frames LEFT JOIN totals USING (entry_id)
WHERE text_report = 'credit' AND label != 'Total'
GROUP BY entry_id, label, last_date, total
