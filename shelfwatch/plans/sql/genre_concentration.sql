SELECT genre_id, sum(owned)::BIGINT AS apps, count(*) AS developers, sum(installed)::BIGINT AS installs,
       sum(part * part) AS hhi, sum(part) FILTER (place <= 4) AS top4_share, arg_min(developer_id, place) AS leader
FROM (
    SELECT genre_id, developer_id, count(*) AS owned, sum(min_installs) AS installed,
           installed / sum(installed) OVER (PARTITION BY genre_id) AS part,
           row_number() OVER (PARTITION BY genre_id ORDER BY installed DESC, developer_id) AS place
    FROM play_docs
    WHERE genre_id IS NOT NULL AND developer_id IS NOT NULL AND min_installs > 0
    GROUP BY genre_id, developer_id
)
GROUP BY genre_id
