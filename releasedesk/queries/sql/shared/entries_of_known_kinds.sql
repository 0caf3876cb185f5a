SELECT entry_id
FROM bank_catalog
WHERE text_report IN ('fiscal', 'percent', 'external', 'money', 'credit', 'rates', 'flow')
  AND chart_report IN ('stack', 'paired', 'signed', 'yearly', 'borrowers', 'funding', 'lines', 'flow')
