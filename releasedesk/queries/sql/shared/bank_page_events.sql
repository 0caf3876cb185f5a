-- The events of every fetch of a bank calendar.
WITH items AS (
    SELECT page_id, area, fetched_at, unnest(json_extract(body, '$.conteudo[*]')) AS item
    FROM (SELECT * REPLACE (if(json_valid(body), body, NULL) AS body) FROM site_pages WHERE kind = 'bank_calendar')
), fields AS (
    SELECT *, item ->> 'evento' AS event, item ->> 'dataEvento' AS day, item ->> 'descricao' AS description FROM items
), periods AS (
    SELECT *, leading_date(day) AS release_date, regexp_extract(
        lower(html_text(description)),
        '(janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro) de ([0-9]{4})',
        ['name', 'year']
    ) AS period
    FROM fields
)
SELECT page_id, area, fetched_at, event, release_date,
       make_date(try_cast(period.year AS INT), month_no, 1) AS reference_date
FROM periods LEFT JOIN month_names ON lower(month_name) = period.name
WHERE event IS NOT NULL AND release_date IS NOT NULL
