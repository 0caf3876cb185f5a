SELECT area, obs_date, strftime(obs_date, '%b/%y') AS month_label,
       max(obs_value) FILTER (label = 'Produção') / 1000 AS produced,
       max(obs_value) FILTER (label = 'Exportação') / 1000 AS exported,
       max(obs_value) FILTER (label = 'Licenciamento Nacionais') / 1000 AS domestic,
       max(obs_value) FILTER (label = 'Licenciamento Importados') / 1000 AS imported
FROM area_workbooks
WHERE recency <= 12
GROUP BY area, obs_date
