WITH apps AS (
    SELECT 'play' AS store, app_id IN (SELECT app_id FROM play_scraped) AS done,
           app_id IN (SELECT app_id FROM play_not_found) AS gone
    FROM play_apps
    UNION ALL
    SELECT 'apple', app_id IN (SELECT app_id FROM apple_scraped), app_id IN (SELECT app_id FROM apple_not_found)
    FROM apple_apps
)
SELECT store, count(done) AS total, count(*) FILTER (done) AS scraped, count(*) FILTER (gone AND NOT done) AS not_found,
       count(*) FILTER (NOT gone AND NOT done) AS remaining, avg((done OR gone)::INTEGER) AS done_share
FROM (VALUES ('play'), ('apple')) AS stores(store) LEFT JOIN apps USING (store)
GROUP BY store
