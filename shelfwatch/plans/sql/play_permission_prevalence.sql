WITH apps AS (
    SELECT app_id, genre_id, permissions, count(*) OVER (PARTITION BY genre_id) AS genre_apps, count(*) OVER () AS total
    FROM play_docs WHERE genre_id IS NOT NULL
),
counts AS (
    SELECT genre_id, permission, genre_apps, total, count(DISTINCT app_id) AS apps
    FROM (SELECT *, unnest(permissions).permission AS permission FROM apps)
    WHERE permission IS NOT NULL
    GROUP BY ALL
)
SELECT genre_id, permission, apps, apps / genre_apps AS share,
       apps / genre_apps / (sum(apps) OVER (PARTITION BY permission) / total) AS lift
FROM counts
