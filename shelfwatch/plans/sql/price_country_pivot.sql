SELECT app_id, sold['us'] AS price_us, sold['gb'] AS price_gb, sold['de'] AS price_de, sold['fr'] AS price_fr,
       sold['it'] AS price_it, sold['ru'] AS price_ru, sold['jp'] AS price_jp, sold['in'] AS price_in,
       sold['br'] AS price_br,
       [code FOR code IN ['us', 'gb', 'de', 'fr', 'it', 'ru', 'jp', 'in', 'br'] IF sold[code] IS NULL]
           AS missing_countries
FROM play_docs
LEFT JOIN (SELECT app_id, map_from_entries(list((country, price))) AS sold FROM play_prices GROUP BY app_id)
    USING (app_id)
WHERE price > 0 OR original_price > 0
