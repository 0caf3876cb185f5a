WITH newest AS (
    SELECT codes, regexp_extract_all(
        regexp_extract(body, '(?s)<table [^>]*id="xgdvConsulta_DXMainTable"[^>]*>(.*?)</table>', 1),
        '(?s)<tr(?: [^>]*)?>(.*?)</tr>', 1
    ) AS table_rows
    FROM survey_pages
    WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codes ORDER BY fetched_at DESC, page_id DESC) = 1
), celled AS (
    SELECT codes, row_no,
           [html_text(cell) FOR cell IN regexp_extract_all(html, '(?s)<t[dh](?: [^>]*)?>(.*?)</t[dh]>', 1)] AS cells,
           cells[1] AS first_cell
    FROM (SELECT codes, generate_subscripts(table_rows, 1) AS row_no, unnest(table_rows) AS html FROM newest)
), dated AS (
    SELECT *, first(len(cells)) OVER (PARTITION BY codes ORDER BY row_no) AS width,
           if(bool_or(row_no > 1 AND first_cell LIKE '%/%/%') OVER (PARTITION BY codes), day_first(first_cell),
              try_strptime(regexp_extract(first_cell, '^[0-9]{2}/[0-9]{4}$'), '%m/%Y')::DATE) AS obs_date
    FROM celled
), last_rows AS (
    SELECT * FROM dated WHERE row_no > 1 AND obs_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY codes, obs_date ORDER BY row_no DESC) = 1
), labelled AS (
    SELECT entry_id, obs_date, cells, generate_subscripts(series_labels, 1)::INT AS label_pos,
           unnest(series_labels) AS label
    FROM complete_survey_entries
    JOIN last_rows ON codes = coalesce(array_to_string(series_ids, ','), '') AND width = len(series_labels) + 1
)
SELECT entry_id, obs_date, label_pos, label, as_number(cell) AS obs_value
FROM (SELECT *, cells[label_pos + 1] AS cell FROM labelled)
