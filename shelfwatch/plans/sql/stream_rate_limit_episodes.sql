WITH hits AS (
    SELECT DISTINCT response_id, country, app_id, fetched_at
    FROM play_responses WHERE starts_with(body, '<!DOCTYPE html')
),
starts AS (
    SELECT country, fetched_at AS started_at
    FROM hits
    QUALIFY (fetched_at - lag(fetched_at) OVER (PARTITION BY country ORDER BY fetched_at) <= INTERVAL 15 MINUTES)
            IS NOT TRUE
)
SELECT hits.country, started_at, max(fetched_at) AS ended_at, count(*) AS hits, count(DISTINCT app_id) AS apps
FROM hits ASOF JOIN starts ON starts.country = hits.country AND started_at <= fetched_at
GROUP BY ALL
