WITH stored AS (
    SELECT * FROM clean_fuel_days UNPIVOT (stored_value FOR figure IN (diesel_pct, diesel_brl, gasolina_pct, gasolina_brl))
), stated AS (
    SELECT * FROM fuel_bulletin_figures
    UNPIVOT (bulletin_value FOR figure IN (diesel_pct, diesel_brl, gasolina_pct, gasolina_brl))
)
SELECT area, gap_date, figure, stored_value, bulletin_value, gap_date < DATE '2025-04-11' AS too_late
FROM stored JOIN stated USING (area, gap_date, figure)
WHERE stored_value != bulletin_value
