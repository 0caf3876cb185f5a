WITH winners AS (
    SELECT area, gap_date, diesel_pct, diesel_brl, gasolina_pct, gasolina_brl, page_id
    FROM bulletin_fetches
    WHERE outcome != 'rejected' AND isodow(gap_date) <= 5 AND fetched_at::DATE - gap_date BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY area, gap_date ORDER BY fetched_at DESC, page_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM clean_fuel_days ANTI JOIN winners USING (area, gap_date)
