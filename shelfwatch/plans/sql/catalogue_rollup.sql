WITH apps AS (
    SELECT shop, coalesce(genre_id, 'unknown') AS shelf, coalesce(year(released)::VARCHAR, 'unknown') AS vintage,
           price, epoch(updated) < scraped_when - 730 * 86400 AS stale, has_section
    FROM (
        SELECT 'play' AS shop, genre_id, released, updated, scraped_when, price, has_section FROM play_docs
        UNION ALL
        SELECT 'apple', primary_genre_id::VARCHAR, released, updated, scraped_when, price, len(labels) > 0
        FROM apple_docs
    )
)
SELECT (3 - bit_count(grouping(shop, shelf, vintage)))::INTEGER AS depth, coalesce(shop, 'all') AS store,
       coalesce(shelf, 'all') AS genre, coalesce(vintage, 'all') AS release_year, count(*) AS apps,
       count(*) FILTER (price > 0) AS paid_apps, count(*) FILTER (stale) AS stale_apps,
       count(*) FILTER (has_section) AS disclosing_apps
FROM apps
GROUP BY ROLLUP (shop, shelf, vintage)
