id_lines AS (
    SELECT *,
           CASE WHEN store = 'play' AND regexp_full_match(lower(text), '[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+') THEN text
                WHEN store = 'apple' AND regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS BIGINT)::VARCHAR
           END AS app_id
    FROM (SELECT *, regexp_replace(line_text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text FROM id_lists)
    WHERE store IN ('play', 'apple')
),
id_files AS (
    SELECT *,
           CASE WHEN store = 'play' OR failed_file IS NULL OR file_name < failed_file THEN 'committed'
                WHEN file_name = failed_file THEN 'failed' ELSE 'skipped' END AS state
    FROM (
        SELECT store, run_id, file_name, count(*) AS line_count, count(*) - count(app_id) AS bad_lines,
               min(line_no) FILTER (app_id IS NULL) AS first_bad_line,
               min(min(file_name) FILTER (app_id IS NULL)) OVER (PARTITION BY store, run_id) AS failed_file
        FROM id_lines
        GROUP BY store, run_id, file_name
    )
)
