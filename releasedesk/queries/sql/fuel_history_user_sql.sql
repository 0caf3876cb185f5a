SELECT * FROM (
    SELECT area, date_trunc('month', gap_date)::DATE AS month_start, count(*) AS stored_days,
           min(diesel_pct) AS diesel_min, max(diesel_pct) AS diesel_max,
           min(gasolina_pct) AS gasolina_min, max(gasolina_pct) AS gasolina_max
    FROM clean_fuel_days
    GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
