WITH types AS (
    SELECT app_id, count(DISTINCT (category, data_type)) FILTER (direction = 'collected') AS collected,
           count(DISTINCT (category, data_type)) FILTER (direction = 'shared') AS shared
    FROM data_types_of_docs WHERE data_type IS NOT NULL GROUP BY app_id
)
SELECT coalesce(price > 0 OR original_price > 0, false) AS paid, coalesce(ad_supported, false) AS ad_supported,
       coalesce(in_app_purchases, false) AS in_app_purchases,
       count(*) AS apps, count(*) FILTER (has_section) AS with_section,
       avg(coalesce(collected, 0)) FILTER (has_section) AS mean_collected,
       avg(coalesce(shared, 0)) FILTER (has_section) AS mean_shared,
       avg(if(shared > 0, 1, 0)) FILTER (has_section) AS sharing_share,
       avg(coalesce(list_unique([pair.permission FOR pair IN permissions]), 0)) AS mean_permissions
FROM play_docs LEFT JOIN types USING (app_id)
GROUP BY 1, 2, 3
