WITH sides AS (
    SELECT series_code, obs_date,
           CASE
               WHEN min(fetched_at) >= DATE '2025-04-01' THEN 'inserted'
               WHEN max(fetched_at) >= DATE '2025-04-01' THEN 'updated'
               ELSE 'kept'
           END AS action
    FROM series_points
    GROUP BY series_code, obs_date
)
SELECT * FROM current_points JOIN sides USING (series_code, obs_date)
