WITH days AS (
    SELECT area, unnest(generate_series(min(gap_date), DATE '2025-04-16', INTERVAL 1 DAY))::DATE AS gap_date
    FROM fuel_gap
    GROUP BY area
)
SELECT area, gap_date,
       if((area, gap_date) IN (SELECT (area, gap_date) FROM fuel_gap), 'incomplete', 'absent') AS reason,
       strftime(gap_date, '%d-%m-%Y') AS request_day
FROM days ANTI JOIN fuel_history_snapshot USING (area, gap_date)
WHERE isodow(gap_date) <= 5
