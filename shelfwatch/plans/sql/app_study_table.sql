WITH labels AS (SELECT app_id, unnest(labels, max_depth := 2) FROM apple_docs),
declared AS (
    SELECT store, app_id, list(DISTINCT category ORDER BY category) FILTER (category IS NOT NULL) AS categories
    FROM (
        SELECT 'play' AS store, app_id, replace(upper(category), ' ', '_') AS category FROM categories_of_docs
        UNION ALL
        SELECT 'apple', app_id::VARCHAR, unnest(data_categories).identifier
        FROM (
            SELECT app_id, data_categories FROM labels
            UNION ALL
            SELECT app_id, unnest(purposes).data_categories FROM labels
        )
    )
    GROUP BY ALL
),
apps AS (
    SELECT * EXCLUDE (categories), IF(declares, coalesce(categories, []), NULL) AS categories
    FROM (
        SELECT 'play' AS store, app_id, developer_id, genre_id AS genre, price, currency, released, ratings AS votes,
               score, has_section AS declares, lower(app_id) AS package
        FROM play_docs
        UNION ALL
        SELECT 'apple', app_id::VARCHAR, developer_id::VARCHAR, primary_genre_id::VARCHAR, price, currency, released,
               reviews, score, len(labels) > 0, lower(bundle_id)
        FROM apple_docs
    )
    LEFT JOIN declared USING (store, app_id)
),
listed AS (SELECT app_id, unnest("similar").app_id AS other FROM play_docs),
rivals AS (
    SELECT pair.app_id, count(*) AS rivals, avg(len(categories)) AS rival_categories
    FROM (SELECT app_id, other FROM listed UNION SELECT other, app_id FROM listed) AS pair
    JOIN apps ON store = 'play' AND apps.app_id = other AND other <> pair.app_id
    GROUP BY ALL
)
SELECT store, apps.app_id, developer_id, genre, price, currency, date_trunc('second', released) AS released, votes,
       IF(votes > 0, score, NULL) AS score, categories,
       (SELECT count(*) FROM apps AS twin WHERE twin.package = apps.package AND twin.store <> apps.store) AS twins,
       nullif(count(developer_id) OVER (PARTITION BY store, developer_id), 0) AS developer_apps,
       IF(store = 'play', (SELECT count(*) FROM play_prices WHERE app_id = apps.app_id), NULL) AS price_rows,
       IF(store = 'play', coalesce(rivals.rivals, 0), NULL) AS rivals, rival_categories
FROM apps LEFT JOIN rivals ON store = 'play' AND rivals.app_id = apps.app_id
