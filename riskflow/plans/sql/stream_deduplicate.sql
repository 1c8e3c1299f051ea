SELECT DISTINCT * EXCLUDE (ingested_at)
FROM card_transactions
WHERE epoch_us(ingested_at) - epoch_us(tx_timestamp) BETWEEN 0 AND 86400000000
