WITH as_published AS (
    SELECT entry_id, r.indicator, release_date, series_code, obs_date, finite(p.obs_value) AS published_value
    FROM release_schedule r
    JOIN (SELECT entry_id, unnest(series_ids) AS series_code FROM bank_catalog) USING (entry_id)
    JOIN series_points p USING (series_code)
    WHERE r.publisher = 'bank' AND obs_date = reference_date AND fetched_at::DATE <= release_date
      AND EXISTS (SELECT 1 FROM publication_log l WHERE l.indicator = r.indicator AND log_day = release_date)
    QUALIFY row_number() OVER (PARTITION BY entry_id, release_date, series_code ORDER BY fetched_at DESC) = 1
)
SELECT as_published.*, obs_value AS current_value
FROM as_published JOIN current_points USING (series_code, obs_date)
WHERE published_value IS NOT NULL AND published_value IS DISTINCT FROM obs_value
