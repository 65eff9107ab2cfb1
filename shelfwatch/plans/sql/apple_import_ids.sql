SELECT app_id, min(listed) = 1 AS is_new, sum(listed)::BIGINT AS times_listed
FROM (
    SELECT app_id, 0 AS listed FROM apple_apps
    UNION ALL
    SELECT TRY_CAST(app_id AS BIGINT), 1
    FROM id_lines JOIN id_files USING (store, run_id, file_name)
    WHERE store = 'apple' AND state = 'committed'
)
GROUP BY app_id
