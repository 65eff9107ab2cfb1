SELECT play.app_id AS play_app_id, apple.app_id AS apple_app_id, play.app_id = bundle_id AS same_case,
       play.price AS play_price, play.currency AS play_currency, play.score AS play_score,
       apple.price AS apple_price, apple.currency AS apple_currency, apple.score AS apple_score,
       (play.released::DATE - apple.released::DATE)::INTEGER AS release_gap_days
FROM play_docs AS play JOIN apple_docs AS apple ON lower(play.app_id) = lower(bundle_id)
