WITH points AS (
    SELECT *, month(obs_date) AS season, 12 * year(obs_date) + month(obs_date) AS t,
           obs_date < max(obs_date) OVER (PARTITION BY series_code) AS trains
    FROM current_points
    WHERE obs_value IS NOT NULL
    QUALIFY bool_and(day(obs_date) = 1) OVER (PARTITION BY series_code)
), seasons AS (
    SELECT series_code, season, avg(t) AS mean_t, avg(obs_value) AS mean_value,
           sum(regr_sxy(obs_value, t)) OVER series / sum(regr_sxx(obs_value, t)) OVER series AS slope
    FROM points
    WHERE trains
    GROUP BY series_code, season
    HAVING count(*) >= 2
    WINDOW series AS (PARTITION BY series_code)
    QUALIFY count(*) OVER series = 12
), fitted AS (
    SELECT *, mean_value + slope * (t - mean_t) AS fit FROM points JOIN seasons USING (series_code, season)
), fits AS (
    SELECT series_code, count(*) FILTER (trains) AS train_points, max(obs_date) AS last_date,
           arg_max(obs_value, obs_date) AS last_value, arg_max(fit, obs_date) AS expected,
           sqrt(avg((obs_value - fit) ^ 2) FILTER (trains)) AS rmse
    FROM fitted
    GROUP BY series_code
)
SELECT *, if(rmse < 1e-6, NULL, ("last_value" - expected) / rmse) AS surprise FROM fits
