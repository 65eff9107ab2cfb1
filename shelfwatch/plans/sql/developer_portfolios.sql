SELECT store, developer_id, last(developer ORDER BY scraped_when, scrape_id) AS developer, count(*) AS apps,
       count(*) FILTER (price > 0) AS paid_apps, count(DISTINCT genre_id) AS genres,
       coalesce(sum(ratings), 0)::BIGINT AS votes, weighted_avg(score, if(ratings > 0, ratings, NULL)) AS mean_score,
       max(updated) AS last_updated
FROM (
    SELECT 'play' AS store, developer_id, genre_id, ratings, developer, scraped_when, scrape_id, price, score, updated
    FROM play_docs
    UNION ALL
    SELECT 'apple', developer_id::VARCHAR, primary_genre_id::VARCHAR, reviews, developer, scraped_when, scrape_id,
           price, score, updated
    FROM apple_docs
)
WHERE developer_id IS NOT NULL
GROUP BY store, developer_id
