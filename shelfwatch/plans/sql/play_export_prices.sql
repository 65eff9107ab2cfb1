SELECT make_timestamp(scraped_when * 1000000) AS scraped_when, app_id, country, currency, price, original_price
FROM play_prices
