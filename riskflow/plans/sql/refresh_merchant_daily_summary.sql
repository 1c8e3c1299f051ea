SELECT merchant_id, tx_date, count(*) AS tx_count, coalesce(sum(cents), 0) / 100 AS amount_sum,
       avg(cents) / 100 AS amount_avg, max(transaction_amount) AS amount_max
FROM dated_payments
WHERE merchant_id IS NOT NULL AND tx_date IS NOT NULL
GROUP BY merchant_id, tx_date
