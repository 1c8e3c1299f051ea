SELECT transaction_id, user_id, tx_timestamp, transaction_amount,
       count(*) OVER prior_day AS prior_count_24h, coalesce(sum(cents) OVER prior_day, 0) / 100 AS prior_sum_24h
FROM dated_payments
WHERE user_id IS NOT NULL AND epoch_us(ingested_at) - micros BETWEEN 0 AND 86400000000
WINDOW prior_day AS (PARTITION BY user_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
