SELECT transaction_id, user_id, tx_timestamp, transaction_amount,
       count(*) OVER prior_week AS prior_count,
       coalesce(sum(cents) OVER prior_week, 0) / 100 AS prior_sum,
       count(DISTINCT merchant_id) OVER prior_week AS prior_merchants,
       max(transaction_amount) OVER prior_week AS prior_max
FROM dated_payments
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
WINDOW prior_week AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp, transaction_amount
FROM card_transactions
WHERE user_id IS NULL OR tx_timestamp IS NULL
