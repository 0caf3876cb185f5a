-- The latest fetch of every series and date.
SELECT series_code, obs_date, finite(p.obs_value) AS obs_value, fetched_at
FROM series_points p
QUALIFY row_number() OVER (PARTITION BY series_code, obs_date ORDER BY fetched_at DESC) = 1
