SELECT transaction_id, user_id, merchant_id, tx_timestamp, transaction_amount, is_fraud, tx_hour, tx_dayofweek,
       month(tx_date)::INTEGER AS tx_month,
       count(*) OVER user_day AS user_count_24h,
       coalesce(sum(cents) OVER user_day, 0) / 100 AS user_sum_24h,
       count(*) OVER merchant_day AS merchant_count_24h,
       coalesce(sum(cents) OVER merchant_day, 0) / 100 AS merchant_sum_24h,
       CASE WHEN sum(cents) OVER user_past > 0 THEN cents / avg(cents) OVER user_past END AS amount_ratio,
       count(*) OVER pair_past / nullif(count(*) OVER user_past, 0) AS merchant_share
FROM dated_payments
WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL AND tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
WINDOW user_day AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       merchant_day AS (PARTITION BY merchant_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       user_past AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       pair_past AS (PARTITION BY user_id, merchant_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
