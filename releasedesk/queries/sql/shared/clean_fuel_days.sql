SELECT area, gap_date, finite(g.diesel_pct) AS diesel_pct, finite(g.diesel_brl) AS diesel_brl,
       finite(g.gasolina_pct) AS gasolina_pct, finite(g.gasolina_brl) AS gasolina_brl
FROM fuel_gap g
