SELECT transaction_id, user_id, merchant_id, tx_timestamp, transaction_amount,
       nullif(count(user_id) OVER same_user, 0) AS user_tx_count,
       avg(cents) FILTER (user_id IS NOT NULL) OVER same_user / 100 AS user_avg_amount,
       nullif(count(merchant_id) OVER same_merchant, 0) AS merchant_tx_count,
       avg(cents) FILTER (merchant_id IS NOT NULL) OVER same_merchant / 100 AS merchant_avg_amount
FROM dated_payments
WINDOW same_user AS (PARTITION BY user_id), same_merchant AS (PARTITION BY merchant_id)
