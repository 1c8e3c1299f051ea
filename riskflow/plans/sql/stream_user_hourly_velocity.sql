SELECT user_id, to_timestamp(floor(micros / 3600000000) * 3600) AS window_start, count(*) AS tx_count,
       coalesce(sum(cents), 0) / 100 AS amount_sum
FROM dated_payments
WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL
GROUP BY user_id, window_start
