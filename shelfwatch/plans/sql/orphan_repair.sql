SELECT store, app_id, bool_or(source = 'scraped') AS in_scraped, bool_or(source = 'not_found') AS in_not_found,
       count(*) FILTER (source = 'prices') AS price_rows,
       store = 'apple' OR regexp_full_match(lower(app_id), '[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+') AS registered
FROM (
    SELECT 'play' AS store, app_id, 'scraped' AS source FROM play_scraped ANTI JOIN play_apps USING (app_id)
    UNION ALL SELECT 'play', app_id, 'not_found' FROM play_not_found ANTI JOIN play_apps USING (app_id)
    UNION ALL SELECT 'play', app_id, 'prices' FROM play_prices ANTI JOIN play_apps USING (app_id)
    UNION ALL SELECT 'apple', app_id::VARCHAR, 'scraped' FROM apple_scraped ANTI JOIN apple_apps USING (app_id)
    UNION ALL SELECT 'apple', app_id::VARCHAR, 'not_found' FROM apple_not_found ANTI JOIN apple_apps USING (app_id)
)
GROUP BY store, app_id
