WITH names AS (
    SELECT 'bank' AS publisher, entry_id, indicator FROM bank_catalog
    UNION ALL SELECT 'survey', entry_id, event FROM survey_catalog
    UNION ALL SELECT 'stats', entry_id, indicator FROM stats_catalog
), lists AS (
    SELECT 'bank' AS publisher, entry_id, series_ids, series_labels FROM bank_catalog
    UNION ALL SELECT 'survey', entry_id, series_ids, series_labels FROM survey_catalog
)
(SELECT publisher, entry_id, 'shared_indicator' AS fault FROM names WHERE indicator IS NOT NULL
 QUALIFY entry_id > min(entry_id) OVER (PARTITION BY publisher, indicator))
UNION SELECT 'survey', entry_id, 'incomplete' FROM survey_catalog ANTI JOIN complete_survey_entries USING (entry_id)
UNION SELECT 'stats', entry_id, 'incomplete' FROM stats_catalog ANTI JOIN complete_stats_entries USING (entry_id)
UNION SELECT publisher, entry_id, 'list_mismatch' FROM lists WHERE coalesce(len(series_ids) != len(series_labels), true)
UNION SELECT publisher, entry_id, 'repeated_label' FROM lists
      WHERE list_count(series_labels) > list_unique(series_labels)
UNION SELECT 'bank', entry_id, 'unknown_series'
      FROM (SELECT entry_id, unnest(series_ids) AS series_code FROM bank_catalog)
      WHERE series_code IS NOT NULL AND series_code NOT IN (SELECT series_code FROM series_points)
UNION SELECT 'bank', entry_id, 'unknown_report' FROM bank_catalog ANTI JOIN entries_of_known_kinds USING (entry_id)
