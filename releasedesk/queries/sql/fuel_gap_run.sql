SELECT area, fuel, last_date, gap_pct, mean_252,
       CASE
           WHEN area || '/' || fuel IN (SELECT indicator FROM logged_today) THEN 'already'
           WHEN NOT is_today THEN 'no_data'
           WHEN last_date IS DISTINCT FROM DATE '2025-04-16' THEN 'stale'
           ELSE 'published'
       END AS status
FROM (SELECT area, is_today, unnest(['diesel_pct', 'gasolina_pct']) AS fuel FROM fuel_listing_dates)
LEFT JOIN report_fuel_gap USING (area, fuel)
