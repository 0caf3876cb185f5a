WITH tabs AS (
    SELECT area, regexp_extract_all(
        regexp_extract(body, '(?s)<div [^>]*[" ]et_pb_tab_content[" ][^>]*>(.*?)</div>', 1), '(?s)<a[ >].*?</a>'
    ) AS links
    FROM newest_site_pages
    WHERE kind = 'vehicle_links'
), merged AS (
    SELECT area, html_text(link) AS caption, min(place) AS place,
           last(regexp_extract_all(link, '^<a[^>]* href="([^"]*)"', 1)[1] ORDER BY place) AS href
    FROM (SELECT area, generate_subscripts(links, 1) AS place, unnest(links) AS link FROM tabs)
    GROUP BY area, caption
)
SELECT area,
       first(untagged(href) ORDER BY place)
           FILTER (contains(caption, '(automóveis, comerciais leves, caminhões, ônibus, total)')) AS sheet_url,
       count(place)::INT AS link_count
FROM tabs LEFT JOIN merged USING (area)
GROUP BY area
