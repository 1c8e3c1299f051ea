SELECT transaction_id, user_id, tx_timestamp, transaction_amount,
       count(*) OVER last_hour AS count_1h, coalesce(sum(cents) OVER last_hour, 0) / 100 AS sum_1h,
       count(*) OVER last_day AS count_24h, coalesce(sum(cents) OVER last_day, 0) / 100 AS sum_24h,
       count(*) OVER last_week AS count_7d, coalesce(sum(cents) OVER last_week, 0) / 100 AS sum_7d
FROM dated_payments
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
WINDOW last_hour AS (PARTITION BY user_id ORDER BY micros RANGE 3600000000 PRECEDING),
       last_day AS (PARTITION BY user_id ORDER BY micros RANGE 86400000000 PRECEDING),
       last_week AS (PARTITION BY user_id ORDER BY micros RANGE 604800000000 PRECEDING)
UNION ALL BY NAME
SELECT transaction_id, user_id, tx_timestamp, transaction_amount
FROM card_transactions
WHERE user_id IS NULL OR tx_timestamp IS NULL
