WITH newest AS (
    SELECT table_code, json_extract(if(json_valid(body), body, NULL), '$[*]') AS records
    FROM stats_payloads
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_code ORDER BY fetched_at DESC, page_id DESC) = 1
), fields AS (
    SELECT table_code, (generate_subscripts(records, 1) - 1)::INT AS record_no, unnest(records) AS record,
           record ->> 'D3C' AS period, record ->> 'D2N' AS label, record ->> 'V' AS cell
    FROM newest
)
SELECT table_code, record_no, try_strptime(regexp_extract(period, '^[0-9]{6}$'), '%Y%m')::DATE AS obs_date, label,
       as_number(cell) AS obs_value
FROM fields
WHERE record_no > 0 AND obs_date IS NOT NULL AND label IS NOT NULL AND obs_value IS NOT NULL
