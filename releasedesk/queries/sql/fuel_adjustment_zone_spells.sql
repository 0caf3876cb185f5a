WITH numbered AS (
    SELECT *, max(gap_date) OVER (PARTITION BY area) AS latest_date,
           row_number() OVER (PARTITION BY area, fuel ORDER BY gap_date)
           - row_number() OVER (PARTITION BY area, fuel, gap_pct <= -20 ORDER BY gap_date) AS spell
    FROM stored_gaps
)
SELECT area, fuel, min(gap_date) AS first_date, max(gap_date) AS last_date, count(*) AS spell_rows,
       min(gap_pct) AS lowest_pct, bool_or(gap_date = latest_date) AS ongoing
FROM numbered
WHERE gap_pct <= -20
GROUP BY area, fuel, spell
