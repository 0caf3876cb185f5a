WITH sums AS (
    SELECT 'bank' AS publisher, entry_id, indicator, obs_date,
           max(obs_value) FILTER (label = 'Total') AS total,
           max(obs_value) FILTER (label = if(chart_report = 'funding', 'Livre', 'Pessoa Física'))
               + max(obs_value) FILTER (label = if(chart_report = 'funding', 'Direcionado', 'Pessoa Jurídica'))
               AS component_sum
    FROM indicator_frames JOIN bank_catalog USING (entry_id)
    WHERE chart_report IN ('borrowers', 'funding')
    GROUP BY entry_id, indicator, obs_date
    UNION ALL
    SELECT 'vehicle', NULL, area, obs_date,
           max(obs_value) FILTER (label = 'Licenciamento Total'),
           max(obs_value) FILTER (label = 'Licenciamento Nacionais')
               + max(obs_value) FILTER (label = 'Licenciamento Importados')
    FROM area_workbooks
    GROUP BY area, obs_date
)
SELECT *, 100 * (component_sum / nullif(total, 0) - 1) AS gap_pct
FROM sums
WHERE abs(component_sum - total) > abs(total) * 0.005
