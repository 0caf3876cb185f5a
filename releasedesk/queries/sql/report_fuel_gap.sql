WITH histories AS (
    SELECT area, fuel, max(gap_date) AS last_date, list(gap_pct ORDER BY gap_date DESC) AS v,
           if(len(v) >= 252, list_avg(v[1:252]), NULL) AS mean
    FROM combined_gaps
    GROUP BY area, fuel
)
SELECT area, fuel, last_date, v[1] AS gap_pct, trunc(v[1])::BIGINT AS whole_pct, snapped(mean) AS mean_252,
       if(v[1] < 0, 'red', 'green') AS colour
FROM histories
