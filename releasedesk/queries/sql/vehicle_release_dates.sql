WITH headings AS (
    SELECT area, [html_text(heading) FOR heading IN regexp_extract_all(body, '(?s)<h4(?: [^>]*)?>(.*?)</h4>', 1)] AS texts
    FROM newest_site_pages
    WHERE kind = 'vehicle_home'
), found AS (
    -- Doubling each separator lets two dates that share one both match.
    SELECT area, regexp_extract_all(
        regexp_replace(' ' || coalesce(array_to_string(texts, ' '), '') || ' ', '[^\pL\pN_/]', '  ', 'g'),
        '[ /]([0-9]{2}/[0-9]{2}/[0-9]{4})[ /]', 1
    ) AS dates, dates[1] AS first_found
    FROM headings
)
SELECT area, day_first(first_found) AS release_date, len(dates)::INT AS dates_found FROM found
