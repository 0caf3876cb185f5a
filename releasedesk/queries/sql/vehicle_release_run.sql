WITH reports AS (
    SELECT area, count(*) AS line_count, max(mom_pct) FILTER (line_no = 1) AS mom_pct,
           max(yoy_pct) FILTER (line_no = 1) AS yoy_pct
    FROM report_vehicle_sector
    GROUP BY area
)
SELECT area, release_date, sheet_url, last_date, mom_pct, yoy_pct,
       CASE
           WHEN area || '/veiculos' IN (SELECT indicator FROM logged_today) THEN 'already'
           WHEN release_date IS DISTINCT FROM DATE '2025-04-16' THEN 'not_due'
           WHEN last_date IS NULL THEN 'error'
           WHEN date_trunc('month', last_date) != DATE '2025-03-01' THEN 'stale'
           WHEN coalesce(line_count, 0) < 5 THEN 'error'
           ELSE 'published'
       END AS status
FROM vehicle_release_dates
LEFT JOIN vehicle_sheet_links USING (area)
LEFT JOIN (SELECT DISTINCT area, last_date FROM area_workbooks) USING (area)
LEFT JOIN reports USING (area)
