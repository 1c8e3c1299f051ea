SELECT transaction_id, merchant_id, tx_timestamp,
       count(*) FILTER (is_fraud IN (0, 1)) OVER settled AS known_outcomes,
       count(*) FILTER (is_fraud = 1) OVER settled AS known_frauds,
       known_frauds / nullif(known_outcomes, 0) AS known_fraud_rate
FROM dated_payments
WHERE merchant_id IS NOT NULL AND tx_timestamp IS NOT NULL
WINDOW settled AS (PARTITION BY merchant_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 604800000001 PRECEDING)
UNION ALL BY NAME
SELECT transaction_id, merchant_id, tx_timestamp
FROM card_transactions
WHERE merchant_id IS NULL OR tx_timestamp IS NULL
