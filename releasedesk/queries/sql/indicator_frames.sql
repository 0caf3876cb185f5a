WITH pairs AS (
    SELECT entry_id, coalesce(finite(c.multiplier), 1) AS multiplier,
           generate_subscripts(series_labels, 1)::INT AS label_pos,
           unnest(series_labels) AS label, unnest(series_ids) AS series_code
    FROM bank_catalog c
), kept AS (
    SELECT * FROM pairs WHERE label IS NOT NULL AND series_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entry_id, label ORDER BY label_pos DESC) = 1
), dates AS (
    SELECT DISTINCT entry_id, obs_date
    FROM kept JOIN current_points USING (series_code)
    WHERE entry_id NOT IN (SELECT entry_id FROM kept ANTI JOIN series_points USING (series_code))
)
SELECT entry_id, obs_date, label, label_pos, obs_value * multiplier AS obs_value
FROM dates JOIN kept USING (entry_id) LEFT JOIN current_points USING (series_code, obs_date)
