WITH awaited AS (
    SELECT entry_id, release_date, reference_date, unnest(list_distinct(series_ids)) AS series_code
    FROM release_schedule JOIN bank_catalog USING (entry_id)
    WHERE publisher = 'bank' AND reference_date IS NOT NULL
), deliveries AS (
    SELECT series_code, obs_date AS reference_date, min(fetched_at) AS delivered_at
    FROM series_points
    WHERE isfinite(obs_value)
    GROUP BY ALL
)
SELECT entry_id, release_date, reference_date, max(delivered_at) AS ready_at,
       (ready_at::DATE - release_date)::INT AS delay_days
FROM awaited LEFT JOIN deliveries USING (series_code, reference_date)
GROUP BY entry_id, release_date, reference_date
HAVING count(delivered_at) = count(*)
