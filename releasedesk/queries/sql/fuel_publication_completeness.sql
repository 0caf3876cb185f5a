SELECT regexp_replace(indicator, '/(diesel|gasolina)_pct$', '') AS area, log_day,
       count(*) FILTER (suffix(indicator, '/diesel_pct')) AS diesel_rows,
       count(*) FILTER (suffix(indicator, '/gasolina_pct')) AS gasolina_rows,
       diesel_rows > 0 AND gasolina_rows > 0 AS all_published,
       diesel_rows > 1 OR gasolina_rows > 1 AS repeated
FROM publication_log
WHERE suffix(indicator, '/diesel_pct') OR suffix(indicator, '/gasolina_pct')
GROUP BY area, log_day
