SELECT batch_no, batch_no // 100 AS queue_no, count(*)::INTEGER AS id_count,
       string_agg(app_id::VARCHAR, ',' ORDER BY app_id) AS ids
FROM (
    SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1) // 100 AS batch_no
    FROM apple_apps ANTI JOIN apple_scraped USING (app_id) ANTI JOIN apple_not_found USING (app_id)
)
GROUP BY batch_no
