WITH taken AS (
    SELECT *, coalesce(original_price > price, false) AS reduced, if(reduced, original_price, price) AS list_price
    FROM play_prices WHERE country = lower(country) AND currency <> '' AND price >= 0
),
compared AS (
    SELECT *, nullif(list_price, 0)
              / nullif(max(list_price) FILTER (country = 'us') OVER (PARTITION BY app_id), 0) AS ratio
    FROM taken
)
SELECT country, currency, count(*) AS apps, count(*) FILTER (reduced) AS on_sale, count(ratio) AS compared,
       median(ratio) AS median_ratio, avg(if(reduced, 1 - price / original_price, NULL)) AS mean_discount
FROM compared
GROUP BY country, currency
