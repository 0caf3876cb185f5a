SELECT entry_id, obs_date AS last_date, monthly_pct, annual_pct,
       '## ' || indicator || ', referência ' || strftime(obs_date, '%m-%Y') || ':' AS heading,
       CASE WHEN monthly_pct > 0 THEN 'Alta de ' WHEN monthly_pct < 0 THEN 'Queda de -' ELSE 'Queda de ' END
           || printf('%.2f', abs(monthly_pct)) || '% mensal.' AS monthly_line,
       CASE WHEN annual_pct > 0 THEN 'Alta de ' WHEN annual_pct < 0 THEN 'Queda de -' ELSE 'Queda de ' END
           || printf('%.2f', abs(annual_pct)) || '% em 12 meses.' AS annual_line
FROM complete_stats_entries JOIN stats_series_frame USING (table_code)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY entry_id)
