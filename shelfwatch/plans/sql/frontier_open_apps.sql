SELECT 'play' AS store, app_id FROM play_apps
WHERE app_id NOT IN (SELECT app_id FROM play_scraped UNION SELECT app_id FROM play_not_found)
UNION ALL
SELECT 'apple', app_id::VARCHAR FROM apple_apps
WHERE app_id NOT IN (SELECT app_id FROM apple_scraped UNION SELECT app_id FROM apple_not_found)
