SELECT column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_value, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value
FROM (VALUES ('transaction_amount'), ('is_fraud')) AS described (column_name)
LEFT JOIN (
    SELECT 'transaction_amount' AS column_name, transaction_amount AS x FROM card_transactions
    UNION ALL
    SELECT 'is_fraud', is_fraud FROM card_transactions
) USING (column_name)
GROUP BY column_name
