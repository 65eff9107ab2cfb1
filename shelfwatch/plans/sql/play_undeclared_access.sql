SELECT app_id, pair."group" AS permission_group, list_sort(list_distinct(list(pair.permission))) AS permissions,
       developer_id, min_installs
FROM (SELECT app_id, developer_id, min_installs, unnest(permissions) AS pair FROM play_docs WHERE has_section) AS asked
WHERE pair."group" IN ('Location', 'Contacts', 'Calendar', 'Photos', 'Audio', 'Messages')
  AND NOT EXISTS (FROM categories_of_docs AS named WHERE named.app_id = asked.app_id AND category = pair."group")
GROUP BY ALL
