WITH fetches AS (
    SELECT *, obs_value != lag(obs_value) OVER (PARTITION BY series_code, obs_date ORDER BY fetched_at) AS revises
    FROM (SELECT DISTINCT * FROM series_points WHERE isfinite(obs_value))
)
SELECT series_code, obs_date, count(*) FILTER (revises) AS revisions,
       arg_min(obs_value, fetched_at) AS first_value, arg_max(obs_value, fetched_at) AS last_value,
       arg_max(obs_value, fetched_at) - arg_min(obs_value, fetched_at) AS correction,
       max(fetched_at) FILTER (revises) AS revised_at
FROM fetches
GROUP BY series_code, obs_date
HAVING revisions > 0
