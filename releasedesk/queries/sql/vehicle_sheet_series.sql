WITH cells AS (
    SELECT DISTINCT sheet_url, row_no, leading_date(col_a) AS obs_date,
           unnest([1, 2, 3, 4, 5]) AS place, unnest([col_b, col_c, col_d, col_e, col_f]) AS cell
    FROM vehicle_sheets
), headers AS (
    SELECT sheet_url, regexp_replace(cell, '^\s+|\s+$', '', 'g') AS label, min(place) AS place
    FROM cells
    WHERE row_no = 5 AND label != ''
    GROUP BY sheet_url, label
), months AS (
    SELECT * FROM cells WHERE row_no > 5 AND obs_date IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet_url, obs_date)
)
SELECT sheet_url, obs_date, label, as_number(cell) AS obs_value,
       dense_rank() OVER (PARTITION BY sheet_url ORDER BY obs_date DESC) <= 24 AS recent
FROM months JOIN headers USING (sheet_url, place)
