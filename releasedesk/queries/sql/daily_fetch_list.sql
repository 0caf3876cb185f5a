WITH due AS (
    SELECT publisher, entry_id, indicator FROM release_schedule WHERE due
), needs AS (
    SELECT publisher, due.indicator, unnest(series_ids) AS request
    FROM due JOIN bank_catalog USING (entry_id) WHERE publisher = 'bank'
    UNION
    SELECT publisher, indicator, coalesce(list_aggregate(series_ids, 'string_agg', ','), '')
    FROM due JOIN survey_catalog USING (entry_id) WHERE publisher = 'survey'
    UNION
    SELECT publisher, due.indicator, table_code || '/' || variable_codes || '/' || request_path
    FROM due JOIN stats_catalog USING (entry_id) WHERE publisher = 'stats'
    UNION
    SELECT 'fuel', area || '/' || fuel, area || '/' || unnest(['2025-04-11', '2025-04-14', '2025-04-15', '2025-04-16'])
    FROM (SELECT area, unnest(['diesel_pct', 'gasolina_pct']) AS fuel FROM fuel_listing_dates WHERE is_today)
    UNION
    SELECT 'vehicle', area || '/veiculos', sheet_url
    FROM vehicle_release_dates JOIN vehicle_sheet_links USING (area) WHERE release_date = DATE '2025-04-16'
)
SELECT publisher, request, count(*) AS indicators
FROM needs ANTI JOIN logged_today USING (indicator)
WHERE request IS NOT NULL
GROUP BY publisher, request
