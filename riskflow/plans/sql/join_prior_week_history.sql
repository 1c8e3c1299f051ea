SELECT transaction_id, user_id, merchant_id, tx_timestamp,
       CASE WHEN user_id IS NOT NULL THEN count(*) OVER user_week END AS user_count_7d,
       CASE WHEN user_id IS NOT NULL THEN coalesce(sum(cents) OVER user_week, 0) / 100 END AS user_sum_7d,
       CASE WHEN merchant_id IS NOT NULL THEN count(*) OVER merchant_week END AS merchant_count_7d,
       CASE WHEN merchant_id IS NOT NULL THEN coalesce(sum(cents) OVER merchant_week, 0) / 100 END AS merchant_sum_7d
FROM (SELECT *, tx_date - DATE '1970-01-01' AS day_no FROM dated_payments WHERE tx_date IS NOT NULL)
WINDOW user_week AS (PARTITION BY user_id ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
       merchant_week AS (PARTITION BY merchant_id ORDER BY day_no RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME
SELECT transaction_id, user_id, merchant_id, tx_timestamp FROM card_transactions WHERE tx_timestamp IS NULL
