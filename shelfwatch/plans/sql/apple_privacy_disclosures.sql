WITH labels AS (SELECT app_id, unnest(labels, max_depth := 2) FROM apple_docs),
branches AS (
    SELECT app_id, identifier AS label, NULL AS purpose, data_categories FROM labels
    WHERE len(data_categories) > 0 OR coalesce(len(purposes), 0) = 0
    UNION ALL
    SELECT app_id, identifier, one.identifier, one.data_categories FROM (SELECT *, unnest(purposes) AS one FROM labels)
),
categories AS (SELECT *, unnest(if(len(data_categories) > 0, data_categories, [NULL])) AS one FROM branches)
SELECT DISTINCT app_id, label, purpose, one.identifier AS category,
       unnest(if(len(one.data_types) > 0, one.data_types, [NULL])) AS data_type
FROM categories
