SELECT DISTINCT event, release_date, reference_date, release_hour,
       if(release_hour = '', NULL, release_hour[1] || ' ' || release_hour[-1]) AS hour_mark,
       strftime(release_date, '%Y-%m-%dT%H:%M:%S') AS release_iso
FROM survey_page_events SEMI JOIN newest_site_pages USING (page_id)
