SELECT coalesce(nullif(if(json_type(doc, '$.country') = 'VARCHAR', doc ->> 'country', ''), ''), 'unknown') AS country,
       coalesce(nullif(if(json_type(doc, '$.language') = 'VARCHAR', doc ->> 'language', ''), ''), 'unknown') AS lang,
       count(*) AS apps, count(*) FILTER (coalesce(len("similar"), 0) = 0) AS without_similar,
       make_timestamp(min(scraped_when) * 1000000) AS first_scraped,
       make_timestamp(max(scraped_when) * 1000000) AS last_scraped
FROM play_docs
GROUP BY ALL
