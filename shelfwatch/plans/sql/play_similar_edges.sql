WITH links AS (
    SELECT app_id, member.app_id AS similar_app_id, min(place)::INTEGER AS best_rank
    FROM (SELECT app_id, unnest("similar") AS member, generate_subscripts("similar", 1) AS place FROM play_docs)
    WHERE member.app_id <> app_id
    GROUP BY ALL
)
SELECT *,
       EXISTS (FROM links AS back WHERE back.app_id = links.similar_app_id AND back.similar_app_id = links.app_id)
           AS mutual,
       CASE WHEN similar_app_id IN (SELECT app_id FROM play_scraped) THEN 'scraped'
            WHEN similar_app_id IN (SELECT app_id FROM play_not_found) THEN 'not_found' ELSE 'open' END AS target_state
FROM links
