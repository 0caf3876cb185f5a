SELECT n.*, if(s.area IS NULL, 'inserted', 'updated') AS action
FROM recent_bulletins n LEFT JOIN fuel_gap s ON s.area = n.area AND s.gap_date = n.gap_date
UNION ALL
SELECT *, 'kept' FROM clean_fuel_days ANTI JOIN recent_bulletins USING (area, gap_date)
