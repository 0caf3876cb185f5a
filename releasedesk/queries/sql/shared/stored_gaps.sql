SELECT area, gap_date, 'diesel_pct' AS fuel, diesel_pct AS gap_pct FROM fuel_history_snapshot
UNION ALL SELECT area, gap_date, 'gasolina_pct', gasolina_pct FROM fuel_history_snapshot
