-- The cells of the workbook that each area links to; recency is 1 on its latest date.
SELECT area, obs_date, label, obs_value,
       dense_rank() OVER (PARTITION BY area ORDER BY obs_date DESC) AS recency,
       max(obs_date) OVER (PARTITION BY area) AS last_date
FROM vehicle_sheet_links JOIN vehicle_sheet_series USING (sheet_url)
