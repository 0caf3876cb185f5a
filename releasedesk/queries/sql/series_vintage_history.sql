WITH fetches AS (
    SELECT DISTINCT series_code, obs_date, fetched_at, finite(obs_value) AS obs_value FROM series_points
), starts AS (
    SELECT * FROM fetches
    WINDOW in_order AS (PARTITION BY series_code, obs_date ORDER BY fetched_at)
    QUALIFY row_number() OVER in_order = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER in_order
)
SELECT series_code, obs_date, (row_number() OVER in_order)::INT AS version_no, obs_value,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY series_code, obs_date ORDER BY fetched_at)
