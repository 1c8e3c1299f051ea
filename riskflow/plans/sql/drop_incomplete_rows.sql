SELECT *
FROM card_transactions
WHERE transaction_id <> '' AND user_id <> '' AND tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
