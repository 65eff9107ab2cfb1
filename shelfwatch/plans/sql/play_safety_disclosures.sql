SELECT app_id, category, data_type, bool_or(direction = 'collected') AS collected,
       bool_or(direction = 'shared') AS shared, bool_and(coalesce(optional, false)) AS optional
FROM data_types_of_docs
WHERE data_type IS NOT NULL
GROUP BY app_id, category, data_type
