SELECT transaction_id, tx_timestamp,
       coalesce(t.transaction_amount, (SELECT median(transaction_amount) FROM card_transactions)) AS transaction_amount,
       t.transaction_amount IS NULL AS amount_was_missing,
       coalesce(merchant_id, 'missing') AS merchant_id,
       coalesce(location_country, 'missing') AS location_country,
       coalesce(device_type, 'missing') AS device_type
FROM card_transactions t
