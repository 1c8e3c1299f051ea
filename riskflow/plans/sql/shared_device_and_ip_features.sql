SELECT transaction_id, tx_timestamp, device_id, ip_address,
       CASE WHEN device_id IS NOT NULL AND tx_timestamp IS NOT NULL
            THEN count(DISTINCT user_id) OVER (PARTITION BY device_id ORDER BY tx_timestamp NULLS LAST)
       END AS users_on_device,
       CASE WHEN ip_address IS NOT NULL AND tx_timestamp IS NOT NULL
            THEN count(DISTINCT user_id) OVER (PARTITION BY ip_address ORDER BY tx_timestamp NULLS LAST)
       END AS users_on_ip
FROM card_transactions
