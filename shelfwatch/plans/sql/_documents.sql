declared_types AS (
    SELECT store, type, unnest(regexp_split_to_array(paths, '\s+')) AS path
    FROM (VALUES
        ('play', 'VARCHAR', 'app_id title description summary installs currency sale_text in_app_purchases_range
            min_android_version developer developer_id developer_email developer_website developer_address
            privacy_policy genre_id teacher_approved_age icon header_image video video_image content_rating
            content_rating_description version recent_changes additional_genre_ids[] screenshots[]
            permissions[].group permissions[].permission similar[].app_id data_safety.security_practices[]
            data_safety.collection[].category data_safety.collection[].data_types[].data_type
            data_safety.collection[].data_types[].purposes'),
        ('play', 'BIGINT', 'min_installs max_installs ratings reviews
            histogram.1 histogram.2 histogram.3 histogram.4 histogram.5'),
        ('play', 'INTEGER', 'min_api target_api'),
        ('play', 'DOUBLE', 'score price original_price'),
        ('play', 'BOOLEAN', 'available in_app_purchases ad_supported data_safety.collection[].data_types[].optional'),
        ('play', 'TIME', 'sale_end_time released updated recent_changes_time'),
        ('play', 'ARRAY', 'additional_genre_ids screenshots permissions similar data_safety.security_practices
            data_safety.collection data_safety.collection[].data_types'),
        ('play', 'OBJECT', 'histogram permissions[] similar[] data_safety data_safety.collection[]
            data_safety.collection[].data_types[]'),
        ('apple', 'VARCHAR', 'bundle_id title description icon primary_genre content_rating required_os_version
            currency developer developer_url developer_website genres[] content_advisories[] languages[]
            screenshots[] supported_devices[] privacy_nutrition_labels[].identifier
            privacy_nutrition_labels[].data_categories[].identifier
            privacy_nutrition_labels[].data_categories[].data_types[]'),
        ('apple', 'BIGINT', 'app_id primary_genre_id size developer_id reviews current_version_reviews genre_ids[]'),
        ('apple', 'DOUBLE', 'price score current_version_score'),
        ('apple', 'TIME', 'released updated scraped_when'),
        ('apple', 'ARRAY', 'genres content_advisories languages screenshots supported_devices genre_ids
            privacy_nutrition_labels privacy_nutrition_labels[].purposes privacy_nutrition_labels[].data_categories
            privacy_nutrition_labels[].data_categories[].data_types'),
        ('apple', 'OBJECT', 'privacy_nutrition_labels[] privacy_nutrition_labels[].data_categories[]')
    ) AS declared(store, type, paths)
),
-- DuckDB also accepts NaN, Infinity and trailing commas, which JSON does not.
all_documents AS (
    SELECT * EXCLUDE (doc),
           CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{')
                AND NOT regexp_matches(regexp_replace(doc, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN doc END AS doc
    FROM (
        SELECT 'play' AS store, scrape_id, app_id, scraped_when, doc FROM play_scraped
        UNION ALL
        SELECT 'apple', scrape_id, app_id::VARCHAR, scraped_when, doc FROM apple_scraped
    )
),
-- Sharing is typed like collection and a purpose like a label, so their paths are folded onto those.
document_nodes AS (
    SELECT store, scrape_id, node.type, node.atom ->> '$' AS atom,
           replace(replace(regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g'),
                   'data_safety.sharing', 'data_safety.collection'), 'labels[].purposes[]', 'labels[]') AS path
    FROM all_documents, json_tree(doc) AS node
),
document_findings AS (
    SELECT DISTINCT store, scrape_id, regexp_extract(path, '^\w+') AS field_name
    FROM document_nodes AS node JOIN declared_types AS declared USING (store, path)
    WHERE node.type <> 'NULL' AND NOT CASE declared.type
        WHEN 'BIGINT' THEN node.type LIKE '%BIGINT' AND TRY_CAST(atom AS BIGINT) IS NOT NULL
        WHEN 'INTEGER' THEN node.type LIKE '%BIGINT' AND TRY_CAST(atom AS INTEGER) IS NOT NULL
        WHEN 'DOUBLE' THEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'TIME' THEN node.type = 'VARCHAR' AND TRY_CAST(atom AS TIMESTAMPTZ) IS NOT NULL
            AND regexp_full_match(atom, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        ELSE node.type = declared.type END
),
sound_documents AS (
    SELECT * FROM all_documents ANTI JOIN document_findings USING (store, scrape_id) WHERE doc IS NOT NULL
),
play_docs AS (
    SELECT scrape_id, app_id, scraped_when, doc, doc ->> '$.similar[*].app_id' AS members,
           timezone('UTC', TRY_CAST(doc ->> 'released' AS TIMESTAMPTZ)) AS released,
           timezone('UTC', TRY_CAST(doc ->> 'updated' AS TIMESTAMPTZ)) AS updated,
           unnest(from_json(doc, '{
               "title": "VARCHAR", "developer": "VARCHAR", "developer_id": "VARCHAR", "genre_id": "VARCHAR",
               "currency": "VARCHAR", "price": "DOUBLE", "original_price": "DOUBLE", "score": "DOUBLE",
               "min_installs": "BIGINT", "ratings": "BIGINT", "histogram": "JSON", "similar": [{"app_id": "VARCHAR"}],
               "available": "BOOLEAN", "ad_supported": "BOOLEAN", "in_app_purchases": "BOOLEAN",
               "permissions": [{"group": "VARCHAR", "permission": "VARCHAR"}]}')),
           coalesce(json_type(doc, '$.data_safety') = 'OBJECT', false) AS has_section
    FROM sound_documents WHERE store = 'play'
),
categories_of_docs AS (
    SELECT app_id, direction, unnest(from_json(doc -> 'data_safety' -> part, '[{"category": "VARCHAR",
               "data_types": [{"data_type": "VARCHAR", "optional": "BOOLEAN", "purposes": "VARCHAR"}]}]'),
               max_depth := 2)
    FROM (
        SELECT *, unnest(['collection', 'sharing']) AS part, unnest(['collected', 'shared']) AS direction
        FROM play_docs
    )
),
data_types_of_docs AS (
    SELECT app_id, direction, category, unnest(data_types, max_depth := 2)
    FROM categories_of_docs WHERE category IS NOT NULL
),
apple_docs AS (
    SELECT scrape_id, TRY_CAST(app_id AS BIGINT) AS app_id, scraped_when,
           timezone('UTC', TRY_CAST(doc ->> 'released' AS TIMESTAMPTZ)) AS released,
           timezone('UTC', TRY_CAST(doc ->> 'updated' AS TIMESTAMPTZ)) AS updated,
           unnest(from_json(doc, '{
               "bundle_id": "VARCHAR", "developer": "VARCHAR", "developer_id": "BIGINT", "primary_genre_id": "BIGINT",
               "currency": "VARCHAR", "price": "DOUBLE", "score": "DOUBLE", "reviews": "BIGINT"}')),
           coalesce(from_json(doc -> 'privacy_nutrition_labels', '[{"identifier": "VARCHAR",
               "data_categories": [{"identifier": "VARCHAR", "data_types": ["VARCHAR"]}],
               "purposes": [{"identifier": "VARCHAR",
                             "data_categories": [{"identifier": "VARCHAR", "data_types": ["VARCHAR"]}]}]}]'),
               []) AS labels
    FROM sound_documents WHERE store = 'apple'
)
