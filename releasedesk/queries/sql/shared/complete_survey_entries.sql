SELECT *
FROM survey_catalog
WHERE series_ids IS NOT NULL AND series_labels IS NOT NULL
  AND event != '' AND chart_title != '' AND subtitle != '' AND emojis != ''
