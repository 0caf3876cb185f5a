SELECT area, fuel, upper(split_part(fuel, '_', 1)) AS fuel_title, min(gap_date) AS first_date, max(gap_date) AS last_date,
       generate_series(floor(min(gap_pct) / 5)::BIGINT * 5, ceil(max(gap_pct) / 5)::BIGINT * 5, 5) AS ticks,
       least(ticks[1], -20) AS band_bottom
FROM combined_gaps
GROUP BY area, fuel
