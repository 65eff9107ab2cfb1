SELECT candidate, regexp_full_match(lower(candidate), '[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+') AS is_valid,
       count(*) AS occurrences
FROM (SELECT app_id AS candidate FROM play_apps UNION ALL SELECT line_text FROM id_lists WHERE store = 'play')
GROUP BY candidate
