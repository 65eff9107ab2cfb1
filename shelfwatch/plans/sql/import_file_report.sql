SELECT *, (sum(imported) OVER (PARTITION BY store, run_id ORDER BY file_name))::BIGINT AS running_total
FROM (SELECT * EXCLUDE (failed_file), if(state = 'committed', line_count - bad_lines, 0) AS imported FROM id_files)
