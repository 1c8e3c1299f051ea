SELECT transaction_id, tx_timestamp, transaction_amount, is_fraud,
       CASE WHEN is_fraud = 1 THEN sum(1 - is_fraud) OVER () / sum(is_fraud) OVER () ELSE 1 END AS weight
FROM card_transactions
WHERE is_fraud IN (0, 1)
