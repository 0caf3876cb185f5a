WITH firsts AS (
    SELECT *, count(DISTINCT label) OVER (PARTITION BY table_code) AS label_count,
           CASE
               WHEN lower(label) LIKE '%12 meses%' OR lower(label) LIKE '%ano anterior%' THEN 'annual'
               WHEN lower(label) LIKE '%mês%' OR lower(label) LIKE '%mensal%' THEN 'monthly'
           END AS measure
    FROM stats_payload_records
    QUALIFY row_number() OVER (PARTITION BY table_code, obs_date, label ORDER BY record_no) = 1
)
SELECT table_code, obs_date,
       first(obs_value ORDER BY label) FILTER (measure = 'monthly') AS monthly_pct,
       first(obs_value ORDER BY label) FILTER (measure = 'annual') AS annual_pct,
       label_count::INT AS label_count
FROM firsts
GROUP BY table_code, obs_date, label_count
HAVING count(*) = label_count
