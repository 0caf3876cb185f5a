SELECT * FROM (
    SELECT 'bank' AS publisher, indicator, label AS series, obs_date, obs_value
    FROM indicator_frames JOIN bank_catalog USING (entry_id)
    UNION ALL
    SELECT 'survey', event, label, obs_date, obs_value FROM survey_table_series JOIN survey_catalog USING (entry_id)
    UNION ALL
    SELECT 'stats', indicator, unnest(['monthly_pct', 'annual_pct']), obs_date, unnest([monthly_pct, annual_pct])
    FROM stats_series_frame JOIN complete_stats_entries USING (table_code)
    UNION ALL
    SELECT 'fuel', area, unnest(['diesel_pct', 'diesel_brl', 'gasolina_pct', 'gasolina_brl']), gap_date,
           unnest([diesel_pct, diesel_brl, gasolina_pct, gasolina_brl])
    FROM fuel_combined_history
    UNION ALL
    SELECT 'vehicle', area, label, obs_date, obs_value FROM area_workbooks
    UNION ALL
    SELECT 'crime', area, unnest(['state_cases', 'capital_cases']), obs_date, unnest([state_cases, capital_cases])
    FROM crime_state_capital_series
)
WHERE obs_value IS NOT NULL
