SELECT entry_id, indicator, text_report, f.last_date,
       CASE text_report
           WHEN 'percent' THEN any_value(p.mom_pct)
           WHEN 'money' THEN any_value(m.mom_pct)
           WHEN 'flow' THEN any_value(month_total)
           WHEN 'fiscal' THEN max(obs_value) FILTER (label = 'MoM_prim')
           WHEN 'external' THEN max(obs_value) FILTER (label = 'MoM')
           ELSE max(obs_value) FILTER (label = 'Total')
       END AS headline
FROM ranked_frames f
LEFT JOIN report_bank_percent p USING (entry_id)
LEFT JOIN report_money_supply m USING (entry_id)
LEFT JOIN report_currency_flow USING (entry_id)
WHERE recency = 1 AND text_report IN ('fiscal', 'percent', 'external', 'money', 'credit', 'rates', 'flow')
GROUP BY entry_id, indicator, text_report, f.last_date
