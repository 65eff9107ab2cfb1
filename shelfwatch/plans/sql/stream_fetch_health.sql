WITH fetches AS (
    SELECT 'play_responses' AS feed, response_id, fetched_at, http_status, body IS NULL AS is_lost,
           starts_with(body, '<!DOCTYPE html') AS is_throttled
    FROM play_responses
    UNION
    SELECT 'apple_responses', response_id, fetched_at, http_status, body IS NULL, http_status = 429 FROM apple_responses
    UNION
    SELECT 'apple_pages', page_id, fetched_at, http_status, body IS NULL, http_status = 429 FROM apple_pages
)
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (is_lost) AS network_errors, count(*) FILTER (NOT is_lost AND is_throttled) AS rate_limited,
       count(*) FILTER (NOT is_lost AND is_throttled IS NOT TRUE AND http_status <> 200) AS http_errors
FROM fetches
GROUP BY ALL
