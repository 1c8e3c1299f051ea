SELECT transaction_id, user_id, merchant_id, tx_timestamp,
       2 * 6371 * asin(sqrt(
           sin(radians(latitude - from_latitude) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(from_latitude)) * sin(radians(longitude - from_longitude) / 2) ^ 2
       )) AS travel_km,
       travel_km / nullif(elapsed_hours, 0) AS travel_kmh,
       travel_km > 1000 * elapsed_hours AS is_impossible
FROM (
    SELECT *, lag(latitude) OVER in_order AS from_latitude, lag(longitude) OVER in_order AS from_longitude,
           (micros - lag(micros) OVER in_order) / 3600000000 AS elapsed_hours
    FROM dated_payments JOIN merchants USING (merchant_id)
    WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL AND latitude + longitude IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY micros, transaction_id NULLS FIRST, merchant_id NULLS FIRST)
)
UNION ALL BY NAME
SELECT transaction_id, user_id, merchant_id, tx_timestamp
FROM card_transactions LEFT JOIN merchants USING (merchant_id)
WHERE user_id IS NULL OR tx_timestamp IS NULL OR latitude + longitude IS NULL
