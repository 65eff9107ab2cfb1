WITH pairs AS (
    SELECT play.app_id, apple.app_id AS apple_id, labels
    FROM play_docs AS play JOIN apple_docs AS apple ON lower(play.app_id) = lower(bundle_id)
    WHERE has_section AND len(labels) > 0
),
labels AS (SELECT app_id, apple_id, unnest(labels, max_depth := 2) FROM pairs),
declarations AS (
    SELECT app_id, apple_id, replace(upper(category), ' ', '_') AS category, 'play' AS side
    FROM pairs JOIN categories_of_docs USING (app_id)
    UNION ALL
    SELECT app_id, apple_id, unnest(data_categories).identifier, 'apple'
    FROM (
        SELECT app_id, apple_id, data_categories FROM labels
        UNION ALL
        SELECT app_id, apple_id, unnest(purposes).data_categories FROM labels
    )
),
sides AS (
    SELECT category, bool_or(side = 'play') AS play, bool_or(side = 'apple') AS apple
    FROM declarations WHERE category IS NOT NULL GROUP BY app_id, apple_id, category
)
SELECT category, count(*) FILTER (play AND apple) AS in_both, count(*) FILTER (NOT apple) AS play_only,
       count(*) FILTER (NOT play) AS apple_only, (SELECT count(*) FROM pairs) - count(*) AS in_neither,
       avg((play AND apple)::INTEGER) AS agreement
FROM sides
GROUP BY category
