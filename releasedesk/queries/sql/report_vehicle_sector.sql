WITH layout(label, line_no, section) AS (
    VALUES ('Licenciamento Total', 1, 'Licenciamento'), ('Licenciamento Nacionais', 2, 'Licenciamento'),
           ('Licenciamento Importados', 3, 'Licenciamento'),
           ('Produção', 4, 'Indústria Nacional'), ('Exportação', 5, 'Indústria Nacional')
), histories AS (
    SELECT area, label, last_date, list(obs_value ORDER BY recency) AS v FROM area_workbooks GROUP BY ALL
)
SELECT area, line_no, section, replace(label, 'Licenciamento ', '') AS caption, last_date,
       100 * (v[1] / nullif(v[2], 0) - 1) AS mom_pct,
       if(list_count(v[1:24]) = 24, 100 * (list_sum(v[1:12]) / nullif(list_sum(v[13:24]), 0) - 1), NULL) AS yoy_pct,
       if(mom_pct >= 0, 'alta', 'queda') AS mom_direction, if(yoy_pct >= 0, 'alta', 'queda') AS yoy_direction
FROM histories JOIN layout USING (label)
