SELECT app_id, min(listed) = 1 AS is_new, sum(listed)::BIGINT AS times_listed
FROM (
    SELECT app_id, 0 AS listed FROM play_apps
    UNION ALL
    SELECT app_id, 1 FROM id_lines WHERE store = 'play' AND app_id IS NOT NULL
)
GROUP BY app_id
