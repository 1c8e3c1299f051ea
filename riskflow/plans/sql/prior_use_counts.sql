SELECT transaction_id, user_id, tx_timestamp, merchant_id, device_id, location_country,
       CASE WHEN merchant_id IS NOT NULL
            THEN rank() OVER (PARTITION BY user_id, merchant_id ORDER BY tx_timestamp) - 1 END AS prior_at_merchant,
       CASE WHEN device_id IS NOT NULL
            THEN rank() OVER (PARTITION BY user_id, device_id ORDER BY tx_timestamp) - 1 END AS prior_on_device,
       CASE WHEN location_country IS NOT NULL
            THEN rank() OVER (PARTITION BY user_id, location_country ORDER BY tx_timestamp) - 1 END AS prior_in_country
FROM card_transactions
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp, merchant_id, device_id, location_country
FROM card_transactions
WHERE user_id IS NULL OR tx_timestamp IS NULL
