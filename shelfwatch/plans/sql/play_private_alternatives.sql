WITH types AS (
    SELECT app_id, count(DISTINCT (category, data_type)) AS types
    FROM data_types_of_docs WHERE data_type IS NOT NULL AND direction = 'collected' GROUP BY app_id
),
apps AS (
    SELECT *, coalesce(types, 0)::INTEGER AS type_count FROM play_docs LEFT JOIN types USING (app_id) WHERE has_section
)
SELECT app.app_id, app.type_count, other.app_id AS alternative_id, other.type_count AS alternative_type_count,
       if(app.currency <> other.currency, NULL, other.price - app.price) AS price_gap
FROM (SELECT *, unnest(members) AS member FROM apps) AS app JOIN apps AS other ON member = other.app_id
WHERE other.available AND other.type_count < app.type_count
QUALIFY row_number() OVER (PARTITION BY app.app_id ORDER BY other.type_count, other.app_id) = 1
