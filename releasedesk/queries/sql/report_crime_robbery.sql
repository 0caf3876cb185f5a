WITH histories AS (
    SELECT area, unnest(['estado', 'capital']) AS scope, max(obs_date) AS last_date,
           unnest([list(state_cases ORDER BY obs_date DESC), list(capital_cases ORDER BY obs_date DESC)]) AS v
    FROM crime_state_capital_series
    GROUP BY area
)
SELECT area, scope, last_date, v[1] AS cases, 100 * (v[1] / nullif(v[2], 0) - 1) AS mom_pct,
       if(list_count(v[1:24]) = 24, 100 * (list_sum(v[1:12]) / nullif(list_sum(v[13:24]), 0) - 1), NULL) AS yoy_pct,
       if(mom_pct > 0, 'Alta', 'Queda') AS mom_direction, if(yoy_pct > 0, 'Alta', 'Queda') AS yoy_direction
FROM histories
