WITH releases AS (
    SELECT *, EXISTS (
        SELECT 1 FROM publication_log l WHERE l.indicator = r.indicator AND log_day = release_date
    ) AS logged
    FROM release_schedule r
    WHERE publisher = 'bank' AND release_date <= DATE '2025-04-16'
), known AS (
    SELECT entry_id, release_date, max(obs_date) AS known_date
    FROM releases
    JOIN (SELECT entry_id, unnest(series_ids) AS series_code FROM bank_catalog) USING (entry_id)
    JOIN series_points USING (series_code)
    WHERE fetched_at::DATE <= release_date
    GROUP BY ALL
)
SELECT entry_id, release_date, reference_date, known_date, coalesce(known_date = reference_date, false) AS fresh,
       logged, fresh AND NOT logged AS owed
FROM releases LEFT JOIN known USING (entry_id, release_date)
