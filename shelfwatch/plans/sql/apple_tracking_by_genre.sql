SELECT *, tracking / nullif(labelled, 0) AS tracking_share
FROM (
    SELECT coalesce(primary_genre_id, 0) AS primary_genre_id, coalesce(price > 0, false) AS paid, count(*) AS apps,
           count(*) FILTER (len(labels) > 0) AS labelled,
           count(*) FILTER (list_contains(names, 'DATA_USED_TO_TRACK_YOU')) AS tracking,
           count(*) FILTER (list_contains(names, 'DATA_LINKED_TO_YOU')) AS linked,
           count(*) FILTER (list_contains(names, 'DATA_NOT_COLLECTED')) AS not_collected
    FROM (SELECT *, [one.identifier FOR one IN labels] AS names FROM apple_docs)
    GROUP BY 1, 2
)
