WITH variables (place, name) AS (
    VALUES (1, 'transaction_amount'), (2, 'tx_hour'), (3, 'tx_dayofweek'), (4, 'is_fraud')
), usable AS (
    SELECT [transaction_amount, tx_hour, tx_dayofweek, is_fraud] AS x
    FROM dated_payments
    WHERE tx_timestamp IS NOT NULL AND transaction_amount IS NOT NULL AND is_fraud IN (0, 1)
)
SELECT a.name AS variable_a, b.name AS variable_b,
       (SELECT nullif(corr(x[a.place], x[b.place]), 'NaN') FROM usable) AS correlation,
       (SELECT count(*) FROM usable) AS row_count
FROM variables a, variables b
