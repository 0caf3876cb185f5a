WITH months AS (
    SELECT 'bank' AS publisher, entry_id, obs_date, mom_pct, yoy_pct FROM bank_percents WHERE chart_report = 'paired'
    UNION ALL
    SELECT 'stats', entry_id, obs_date, monthly_pct, annual_pct
    FROM complete_stats_entries JOIN stats_series_frame USING (table_code)
), latest AS (
    SELECT * FROM months QUALIFY row_number() OVER (PARTITION BY publisher, entry_id ORDER BY obs_date DESC) <= 13
)
SELECT publisher, entry_id, obs_date,
       (row_number() OVER (PARTITION BY publisher, entry_id ORDER BY obs_date) - 1)::INT AS bar_no,
       strftime(obs_date, '%b/%y') AS month_label, mom_pct, yoy_pct
FROM latest
