WITH RECURSIVE links AS (SELECT app_id, unnest("similar").app_id AS target FROM play_docs),
reached (app_id, hops, nearest_source) USING KEY (app_id) AS (
    SELECT DISTINCT app_id, 0, app_id FROM id_lines WHERE store = 'play' AND app_id IS NOT NULL
    UNION
    SELECT target, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (app_id)
    WHERE target NOT IN (SELECT app_id FROM recurring.reached)
    GROUP BY target
)
SELECT app_id, hops, nearest_source
FROM (SELECT app_id FROM play_docs UNION SELECT target FROM links WHERE target IS NOT NULL)
FULL JOIN reached USING (app_id)
