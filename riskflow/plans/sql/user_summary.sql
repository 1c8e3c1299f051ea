SELECT user_id, count(*) AS tx_count, coalesce(sum(cents), 0) / 100 AS amount_sum, avg(cents) / 100 AS amount_avg,
       min(transaction_amount) AS amount_min, max(transaction_amount) AS amount_max,
       min(tx_timestamp) AS first_at, max(tx_timestamp) AS last_at,
       max(transaction_amount) FILTER (is_last) AS last_amount
FROM (SELECT *, tx_timestamp = max(tx_timestamp) OVER (PARTITION BY user_id) AS is_last FROM dated_payments)
WHERE user_id IS NOT NULL
GROUP BY user_id
