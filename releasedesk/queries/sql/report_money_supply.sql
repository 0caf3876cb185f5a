WITH bases AS (
    SELECT entry_id, last_date, max(obs_value) FILTER (recency = 1) AS stock,
           max(obs_value) FILTER (recency = 2) AS previous,
           max(obs_value) FILTER (obs_date = last_date - INTERVAL 1 YEAR) AS year_ago,
           max(obs_value) FILTER (obs_date = DATE '2022-12-01') AS end_of_2022,
           max(obs_value) FILTER (obs_date = DATE '2019-12-01') AS end_of_2019
    FROM ranked_frames
    WHERE text_report = 'money' AND is_first_label
    GROUP BY entry_id, last_date
)
SELECT entry_id, last_date, stock / 1e6 AS trillions,
       100 * (stock / nullif(previous, 0) - 1) AS mom_pct, 100 * (stock / nullif(year_ago, 0) - 1) AS yoy_pct,
       100 * (stock / nullif(end_of_2022, 0) - 1) AS since_2022_pct,
       100 * (stock / nullif(end_of_2019, 0) - 1) AS since_2019_pct
FROM bases
