SELECT genre_id, (row_number() OVER ranking)::INTEGER AS place, app_id, title, min_installs,
       list_dot_product(bars, [1, 2, 3, 4, 5]) / nullif(list_sum(bars), 0) AS mean_stars,
       bars[1] / nullif(list_sum(bars), 0) AS one_star_share
FROM (
    SELECT *, [coalesce((histogram ->> ('$."' || stars || '"'))::DOUBLE, 0) FOR stars IN range(1, 6)] AS bars
    FROM play_docs
    WHERE available AND genre_id IS NOT NULL AND min_installs IS NOT NULL
)
WINDOW ranking AS (PARTITION BY genre_id ORDER BY min_installs DESC, coalesce(ratings, 0) DESC, app_id)
QUALIFY place <= 10
