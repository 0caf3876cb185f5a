SELECT area, fuel, gap_date, gap_pct, snapped(mean) AS mean_252
FROM (
    SELECT *, if(count(*) OVER one_year = 252, avg(gap_pct) OVER one_year, NULL) AS mean
    FROM stored_gaps
    WINDOW one_year AS (PARTITION BY area, fuel ORDER BY gap_date ROWS 251 PRECEDING)
)
