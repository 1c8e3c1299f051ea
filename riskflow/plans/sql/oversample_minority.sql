SELECT transaction_id, tx_timestamp, transaction_amount, is_fraud,
       unnest(generate_series(1, CASE WHEN is_fraud = 1 THEN greatest(1, copies) ELSE 1 END))::INTEGER AS copy_no
FROM (
    SELECT *, (sum(1 - is_fraud) OVER () // nullif(10 * sum(is_fraud) OVER (), 0))::BIGINT AS copies
    FROM card_transactions
    WHERE is_fraud IN (0, 1)
)
