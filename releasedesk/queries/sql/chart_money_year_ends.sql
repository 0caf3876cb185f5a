WITH stock AS (
    SELECT *, year(obs_date) AS year
    FROM ranked_frames
    WHERE chart_report = 'yearly' AND label = 'MoM' AND obs_date >= DATE '2019-01-01'
), years AS (
    SELECT entry_id, max(obs_date) AS reached, unnest(generate_series(min(year), max(year))) AS year
    FROM stock
    GROUP BY entry_id
)
SELECT entry_id, make_date(year, 12, 31) AS year_end,
       last(obs_value ORDER BY obs_date) FILTER (obs_value IS NOT NULL) / 1e6 AS trillions,
       if(year = year(reached), strftime(reached, '%b/%Y'), year::VARCHAR) AS tick_label
FROM years LEFT JOIN stock USING (entry_id, year)
GROUP BY entry_id, year, reached
