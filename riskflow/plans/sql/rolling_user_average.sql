SELECT transaction_id, user_id, tx_timestamp, transaction_amount,
       (count(*) OVER recent)::INTEGER AS frame_rows, avg(cents) OVER recent / 100 AS rolling_avg
FROM dated_payments
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
WINDOW recent AS (
    PARTITION BY user_id ORDER BY tx_timestamp, transaction_id NULLS FIRST, transaction_amount NULLS FIRST
    ROWS 30 PRECEDING
)
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp, transaction_amount
FROM card_transactions
WHERE user_id IS NULL OR tx_timestamp IS NULL
