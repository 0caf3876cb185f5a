SELECT * FROM (
    SELECT area, gap_date,
           coalesce(n.diesel_pct, s.diesel_pct) AS diesel_pct, coalesce(n.diesel_brl, s.diesel_brl) AS diesel_brl,
           coalesce(n.gasolina_pct, s.gasolina_pct) AS gasolina_pct,
           coalesce(n.gasolina_brl, s.gasolina_brl) AS gasolina_brl,
           CASE list_count([n.diesel_pct, n.diesel_brl, n.gasolina_pct, n.gasolina_brl])
               WHEN 4 THEN 'new' WHEN 0 THEN 'stored' ELSE 'mixed'
           END AS origin
    FROM recent_bulletins n FULL JOIN fuel_history_snapshot s USING (area, gap_date)
)
WHERE COLUMNS(*) IS NOT NULL
