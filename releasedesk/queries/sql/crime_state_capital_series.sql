WITH robberies AS (
    SELECT * FROM crime_monthly_counts
    WHERE obs_date >= DATE '2022-01-01' AND offence = 'TOTAL DE ROUBO - OUTROS (1)'
    QUALIFY row_number() OVER (PARTITION BY area, group_type, group_no, obs_date ORDER BY offence_pos) = 1
)
SELECT area, obs_date, s.cases AS state_cases, c.cases AS capital_cases, strftime(obs_date, '%b/%y') AS month_label,
       row_number() OVER latest_first <= 25 AS recent, row_number() OVER latest_first <= 13 AS charted
FROM robberies s JOIN robberies c USING (area, obs_date)
WHERE s.group_type = 'ESTADO' AND s.group_no = 0 AND c.group_type = 'REGIÃO' AND c.group_no = 1
WINDOW latest_first AS (PARTITION BY area ORDER BY obs_date DESC)
