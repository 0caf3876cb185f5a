-- The outcome and figures of every fetch of a bulletin.
WITH contents AS (
    SELECT *, regexp_extract_all(
        body, '(?s)<div [^>]*(?:page-content[^>"]* blog-content|blog-content[^>"]* page-content)[" ][^>]*>(.*?)</div>', 1
    )[1] AS content
    FROM fuel_pages
), texts AS (
    SELECT *, list_transform(
        regexp_split_to_array(content, '<[^>]*>'),
        lambda run: regexp_replace(coalesce(untagged(run), ''), '^[\s\x{a0}]+|[\s\x{a0}]+$', '', 'g')
    ) AS runs
    FROM contents
), found AS (
    SELECT *,
        [replace(hit, ',', '.')::DOUBLE FOR hit IN flatten([
            regexp_extract_all(run, '([+-]?[0-9]+(,[0-9]+)?)%', 1) FOR run IN runs IF run ^@ 'Defasagem média de'
        ])] AS percents,
        [replace(replace(replace(hit, 'R$', ''), '–', '-'), ',', '.')::DOUBLE FOR hit IN regexp_extract_all(
            array_to_string(runs, ''), 'média de:?\n? ?([-+–]?R\$[0-9]+(,[0-9]+)?)', 1
        )] AS amounts
    FROM texts
)
SELECT page_id, area, gap_date, fetched_at,
       CASE WHEN body IS NULL THEN 'failed' WHEN len(amounts) >= 2 THEN 'ok' ELSE 'rejected' END AS outcome,
       if(outcome = 'ok', percents[1], NULL) AS diesel_pct, if(outcome = 'ok', amounts[1], NULL) AS diesel_brl,
       if(outcome = 'ok', percents[-1], NULL) AS gasolina_pct, if(outcome = 'ok', amounts[2], NULL) AS gasolina_brl
FROM found
