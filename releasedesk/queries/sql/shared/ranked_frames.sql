-- The frames with their entry's kinds; recency is 1 on an entry's latest date.
SELECT f.*, indicator, is_raw, text_report, chart_report,
       dense_rank() OVER (PARTITION BY entry_id ORDER BY obs_date DESC) AS recency,
       max(obs_date) OVER (PARTITION BY entry_id) AS last_date,
       label_pos = min(label_pos) OVER (PARTITION BY entry_id) AS is_first_label
FROM indicator_frames f JOIN bank_catalog USING (entry_id)
