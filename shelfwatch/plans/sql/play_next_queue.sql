SELECT app_id, (row_number() OVER (ORDER BY app_id))::INTEGER AS queue_position, 'us' AS country, 'en' AS lang
FROM play_apps ANTI JOIN play_scraped USING (app_id) ANTI JOIN play_not_found USING (app_id)
QUALIFY queue_position <= 1000
