SELECT transaction_id, user_id, tx_timestamp, location_country,
       (micros - lag(micros) OVER in_order) / 1000000 AS gap_seconds,
       location_country <> lag(location_country) OVER in_order AS country_changed
FROM dated_payments
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY micros, transaction_id NULLS FIRST, location_country NULLS FIRST)
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp, location_country
FROM card_transactions
WHERE user_id IS NULL OR tx_timestamp IS NULL
