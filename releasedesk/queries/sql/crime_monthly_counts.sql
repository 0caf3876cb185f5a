WITH newest AS (
    SELECT area, group_type, group_no, ref_year,
           json_extract(if(json_valid(body), body, NULL), '$.data[0].listaDados[*]') AS offences
    FROM crime_payloads
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area, group_type, group_no, ref_year ORDER BY fetched_at DESC, page_id DESC
    ) = 1
), elements AS (
    SELECT * EXCLUDE (offences), generate_subscripts(offences, 1)::INT AS offence_pos, unnest(offences) AS element
    FROM newest
)
SELECT area, group_type, group_no, make_date(ref_year, month_no, 1) AS obs_date, offence_pos,
       element ->> '$.delito.delito' AS offence,
       try_cast(element ->> strip_accents(lower(month_name)) AS BIGINT) AS cases
FROM elements JOIN month_names ON true
QUALIFY bool_or(cases IS DISTINCT FROM 0) OVER (PARTITION BY area, group_type, group_no, obs_date)
