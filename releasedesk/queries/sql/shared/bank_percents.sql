-- The monthly and twelve-month percents of every frame, computed for raw entries and else as delivered.
SELECT entry_id, obs_date, recency, text_report, chart_report,
       if(is_raw, any_value(mom_pct), max(obs_value) FILTER (label = 'MoM')) AS mom_pct,
       if(is_raw, any_value(yoy_pct), max(obs_value) FILTER (label = 'YoY')) AS yoy_pct
FROM ranked_frames LEFT JOIN raw_index_to_percent USING (entry_id, obs_date)
GROUP BY entry_id, obs_date, recency, text_report, chart_report, is_raw
