WITH histories AS (
    SELECT series_code, max(obs_date) AS last_date, list(obs_value ORDER BY obs_date DESC) AS v
    FROM current_points
    GROUP BY series_code
), changes AS (
    SELECT *, list_sum(v[1:12]) AS this_year, list_sum(v[13:24]) AS year_before,
           100 * (v[1] / nullif(v[2], 0) - 1) AS mom,
           if(list_count(v[1:24]) = 24, 100 * (snapped(this_year) / nullif(snapped(year_before), 0) - 1), NULL) AS yoy
    FROM histories
)
SELECT series_code, last_date, v[1] AS last_value, snapped(mom) AS mom_pct, snapped(yoy) AS yoy_pct FROM changes
