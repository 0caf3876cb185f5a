SELECT * EXCLUDE (outcome)
FROM fuel_bulletin_figures
WHERE outcome != 'rejected' AND isodow(gap_date) <= 5 AND gap_date BETWEEN DATE '2025-04-11' AND DATE '2025-04-16'
