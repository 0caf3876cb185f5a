SELECT DISTINCT event, release_date, reference_date
FROM stats_page_events SEMI JOIN newest_site_pages USING (page_id)
