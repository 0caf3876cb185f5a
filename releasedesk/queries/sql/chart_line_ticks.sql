WITH spans AS (
    SELECT publisher, entry_id, min(obs_date) AS first_date, max(obs_date) AS last_date
    FROM chart_line_points
    GROUP BY ALL
), axes AS (
    SELECT publisher, entry_id, if(
        publisher = 'bank',
        list_sort(list_distinct([first_date, last_date] || generate_series(
            date_trunc('month', first_date - 1) + INTERVAL 1 MONTH, last_date, INTERVAL 4 MONTH
        )::DATE[])),
        [first_date + (k * (last_date - first_date) // 29)::INT FOR k IN range(30)]
    ) AS ticks
    FROM spans
)
SELECT publisher, entry_id, (generate_subscripts(ticks, 1) - 1)::INT AS tick_no, unnest(ticks) AS tick_date FROM axes
