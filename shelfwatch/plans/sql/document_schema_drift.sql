WITH present AS (SELECT DISTINCT store, scrape_id, unnest(json_keys(doc)) AS field_name FROM all_documents),
expected AS (
    SELECT store, scrape_id, path AS field_name FROM all_documents JOIN declared_types USING (store)
    WHERE doc IS NOT NULL AND regexp_full_match(path, '\w+')
)
SELECT store, field_name, finding, count(*) AS doc_count, min(scrape_id) AS first_scrape_id
FROM (
    SELECT *, 'wrong_type' AS finding FROM document_findings
    UNION ALL SELECT store, scrape_id, '', 'unreadable' FROM all_documents WHERE doc IS NULL
    UNION ALL SELECT *, 'absent' FROM (FROM expected EXCEPT FROM present)
    UNION ALL SELECT *, 'not_exported' FROM (FROM present EXCEPT FROM expected)
)
GROUP BY store, field_name, finding
