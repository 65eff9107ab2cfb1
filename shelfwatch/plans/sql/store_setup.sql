WITH genres AS (
    SELECT unnest(generate_series(low, high)) AS genre
    FROM (VALUES (6000, 6018), (6020, 6024), (7001, 7009), (7011, 7019), (13001, 13015), (13017, 13021), (13023, 13030))
        AS ranges(low, high)
),
grid AS (SELECT genre, unnest(string_split('ABCDEFGHIJKLMNOPQRSTUVWXYZ*', '')) AS letter FROM genres)
SELECT genre, letter, page_reached, false AS inserted FROM spider_progress
UNION ALL
SELECT genre, letter, 1, true FROM grid ANTI JOIN spider_progress USING (genre, letter)
